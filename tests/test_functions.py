"""Column functions: payload parsing, id derivations and age bands."""

from pyspark.sql import functions as F

from adfunnel.functions import age_band, age_from_idcard, gender_from_idcard, idcard_form, is_json_object
from adfunnel.functions.age_band import register_age_band_function
from adfunnel.functions.payload import payload_form, payload_map


def test_payload_value_rules(spark):
    # Made-up payloads covering valid, repeated-key and malformed JSON.
    cases = [
        ('{"a":"x"}', "x", True),
        ('{"a":"first","a":"second"}', "first", True),
        ('{"a":12}', "12", True),
        ('{"a":null}', None, True),
        ('{"b":"y"}', None, True),
        ("{}", None, True),
        (' {"a":"s"} ', "s", True),
        ('{"a":"x","b":', None, False),
        ('{"a":"x"} trailing', None, False),
        ('{"a":"x"}{"b":1}', None, False),
        ("{'a':'q'}", None, False),
        ('{"a":"it\'s"}', "it's", True),
        ("", None, False),
        (None, None, False),
        ("12", None, False),
        ("[1]", None, False),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "exts string")
    got = df.select(F.try_element_at(payload_map("exts"), F.lit("a")).alias("v"), is_json_object("exts").alias("ok")).collect()
    for (text, want_v, want_ok), row in zip(cases, got):
        assert row.v == want_v, text
        assert row.ok == want_ok, text


def test_payload_form(spark):
    df = spark.createDataFrame([(None,), ("",), ("{bad",), ("5",), ("{}",), ('{"k":"v"}',)], "exts string")
    got = [r[0] for r in df.select(payload_form("exts")).collect()]
    assert got == ["null", "empty", "invalid", "invalid", "ok", "ok"]


def test_idcard_derivations(spark):
    # Made-up personal id numbers.
    cases = [
        ("990001199401010011", 25, 1),
        ("99000219930101002X", 26, 0),
        ("id:990001199401010011", 25, 1),
        ("9900011994", 25, None),
        ("990001900101003", -6982, None),
        ("unknown", None, None),
        ("", None, None),
        (None, None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "idcard string")
    got = df.select(age_from_idcard("idcard", 2019).alias("age"), gender_from_idcard("idcard").alias("g")).collect()
    for (text, age, gender), row in zip(cases, got):
        assert (row.age, row.g) == (age, gender), text


def test_idcard_form(spark):
    cases = [(None, "null"), ("unknown", "unknown"), ("", "empty"), ("99000219930101002X", "18"),
             ("99000219930101002x", "18"), ("990002199301010021", "18"), ("990001900101003", "15"),
             ("id:990001199401010011", "other"), ("9900011994", "other")]
    df = spark.createDataFrame([(c[0],) for c in cases], "idcard string")
    got = [r[0] for r in df.select(idcard_form("idcard")).collect()]
    assert got == [c[1] for c in cases]


def test_age_band_boundaries(spark):
    ints = [(None, ""), (-1, ""), (0, ""), (1, "1"), (17, "1"), (18, "2"), (25, "2"), (26, "3"), (35, "3"),
            (36, "4"), (45, "4"), (46, "5"), (100, "5"), (101, "")]
    df = spark.createDataFrame([(a,) for a, _ in ints], "age int")
    assert [r[0] for r in df.select(age_band("age")).collect()] == [b for _, b in ints]
    texts = [("+20", "2"), ("20", "2"), ("abc", ""), ("20.0", ""), (" 20 ", ""), (None, ""),
             ("99999999999999999999999", "")]
    tf = spark.createDataFrame([(a,) for a, _ in texts], "age string")
    assert [r[0] for r in tf.select(age_band("age", text_input=True)).collect()] == [b for _, b in texts]


def test_age_band_sql_function(spark):
    name = register_age_band_function(spark, "age_band_test")
    got = spark.sql(
        f"SELECT {name}(17), {name}(18), {name}(NULL), {name}(' 20 '), {name}('+46'), {name}(101)"
    ).collect()[0]
    assert tuple(got) == ("1", "2", "", "", "5", "")
    plan = spark.sql(f"SELECT {name}(id) FROM range(3)")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_filters_reach_the_scan(spark, tmp_path):
    from adfunnel.operators.filters import filter_stage

    path = str(tmp_path / "log")
    spark.createDataFrame([("s", "01", "20260301")], "release_session string, release_status string, bdp_day string") \
        .write.partitionBy("bdp_day").parquet(path)
    df = filter_stage(spark.read.schema("release_session string, release_status string, bdp_day string").parquet(path),
                      "01", ["20260301"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(bdp_day" in plan
    assert "PushedFilters: [IsNotNull(release_status), EqualTo(release_status,01)]" in plan
    assert df.select(F.count("*")).collect()[0][0] == 1


def test_payload_values(spark):
    from adfunnel.functions.payload import with_payload_values

    # Made-up payloads: repeated keys, numbers, nested values, text that is not one JSON object.
    cases = {
        '{"a":"1","b":2.50,"a":"3","b":"x"}': ("1", "2.50"),
        '{"a":114.593590,"b":1e3}': ("114.593590", "1e3"),
        '{"a":{"z":[1, 2]},"b":null}': ('{"z":[1,2]}', None),
        '{"a":"1"': (None, None),
        '{"a":1}]': (None, None),
        '{"a":1}] junk': (None, None),
        '{"a":"x\ty"}': (None, None),
        "{'a':1}": (None, None),
    }
    rows = with_payload_values(spark.createDataFrame([(k,) for k in cases], "exts string"), ["a", "b"])
    assert {r.exts: (r.a, r.b) for r in rows.collect()} == cases
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_payloads_with_many_keys_and_strings(spark):
    import json

    from adfunnel.functions.payload import with_payload_values

    # Made-up payloads, far longer than usual ones.
    many = json.dumps({**{f"k{i}": i if i % 2 else str(i) for i in range(20_000)}, "a": 1.50})
    listed = json.dumps({"list": ["x: 1"] * 20_000, "a": "last"})
    cases = [(many, "1.5"), (listed, "last"), ('{"b":"\\": 5","a":007e}', None), ('{"b":"\\": 5", "a" : -5.0}', "-5.0"), ('{"b":": 5","a":6}', "6")]
    rows = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(cases)], "n int, exts string")
    got = {r.n: r.a for r in with_payload_values(rows, ["a"]).collect()}
    assert got == {k: want for k, (_, want) in enumerate(cases)}


def test_keys_written_with_escapes_are_found(spark):
    from adfunnel.functions.payload import with_payload_values

    # Made-up payloads.
    payloads = ['{"idcard": 12.50}', '{"\\u0069dcard":"b"}', '{"id":"c"}', '{"id":"idcard"}', '{"idcard":"d"', "", None]
    rows = with_payload_values(spark.createDataFrame([(p,) for p in payloads], "exts string"), ["idcard", "id"]).collect()
    assert [(r.idcard, r.id) for r in rows] == [("12.50", None), ("b", None), (None, "c"), (None, "idcard"), (None, None), (None, None), (None, None)]
