"""Column-level functions: payload parsing, personal-id derivations, age bands.

Every function returns a ``pyspark.sql.Column`` built from Spark built-ins, so
it stays inside whole-stage code generation and needs no Python worker.
"""

from adfunnel.functions.age_band import age_band, register_age_band_function
from adfunnel.functions.idcard import age_from_idcard, gender_from_idcard, idcard_form
from adfunnel.functions.payload import is_json_object, payload_form, payload_map, with_payload_values

__all__ = [
    "age_band",
    "register_age_band_function",
    "age_from_idcard",
    "gender_from_idcard",
    "idcard_form",
    "is_json_object",
    "payload_form",
    "payload_map",
    "with_payload_values",
]
