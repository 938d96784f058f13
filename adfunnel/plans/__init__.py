"""Table plans: lazy DataFrame transforms that build detail tables, marts and reports."""
