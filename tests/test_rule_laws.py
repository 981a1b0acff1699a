"""Pattern rules run whatever dialect a pattern is written in. Rows are made up for the tests."""

from __future__ import annotations

from tablewright.operators.quality import Rule, validate


def test_no_pattern_ends_the_job(spark):
    df = spark.createDataFrame([(1, "aab"), (2, "xyz"), (3, None)], "id long, t string")
    patterns = {
        "named": r"(?P<a>a)(?P=a)b", "plain": "[a-c]+$", "python_only": "(?(1)a|b)", "java_only": r"\p{Alpha}+", "broken": "(", "none": None}
    report, _ = validate(df, [Rule(k, "t", "regex", regex_pattern=p) for k, p in patterns.items()], "id")
    found = {r.rule_id: r.violating_count for r in report.collect()}
    assert found == {"named": 1, "plain": 1, "python_only": 0, "java_only": 0, "broken": 0, "none": 0}


def test_unique_and_type_rules(spark):
    rows = [(1, "a", "yes", 1), (2, "a", "TRUE ", 2), (3, None, "maybe", 3), (4, None, None, None), (5, "b", "0", 5)]
    df = spark.createDataFrame(rows, "id long, t string, flag string, n int")
    rules = [Rule("repeats", "t", "unique"), Rule("ids", "id", "unique"), Rule("truth", "flag", "type", expected_type="boolean"),
             Rule("text", "t", "type", expected_type="string"), Rule("number_as_text", "n", "type", expected_type="string")]
    report, quarantine = validate(df, rules, "id")
    found = {r.rule_id: (r.violating_count, r.sample_ids) for r in report.collect()}
    assert found == {"repeats": (4, [1, 2, 3, 4]), "ids": (0, []), "truth": (1, [3]), "text": (0, []), "number_as_text": (4, [1, 2, 3, 5])}
    assert quarantine.columns == [*df.columns, "broken_rules"]
    assert {r.id: sorted(r.broken_rules) for r in quarantine.collect()}[4] == ["repeats"]
