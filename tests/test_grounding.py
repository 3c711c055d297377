"""Which weaknesses explanations name, against their context and the catalog."""

from vulnlake.plans.grounding import explanation_grounding


def test_cited_weaknesses_are_sorted_by_what_is_known_of_them(spark):
    # Answers made up for the test.
    answers = spark.createDataFrame([(1, "See cwe-79, CWE-079 and CWE-79."), (2, "CWE-20 or CWE-9? CWE-1000, CWE-x"), (3, None), (4, "Safe.")],
                                    "request_id long, answer string")
    context = spark.createDataFrame([(1, "79"), (1, "9"), (1, "79"), (3, "9")], "request_id long, weakness_id string")
    bronze = spark.createDataFrame([("a", "79"), ("b", "79"), ("a", "9"), ("a", "20"), ("b", "9")], "source_id string, weakness_id string")
    silver = bronze.where("weakness_id != '20' and not (source_id = 'b' and weakness_id = '9')")
    found = {r[0]: r[1:] for r in explanation_grounding(answers, context, bronze, silver).collect()}
    assert found == {
        1: ("See cwe-79, CWE-079 and CWE-79.", ["79", "9"], ["079", "79"], ["079"], [], ["079"]),
        2: ("CWE-20 or CWE-9? CWE-1000, CWE-x", [], ["1000", "20", "9"], ["1000", "20", "9"], ["20"], ["1000"]),
        3: (None, ["9"], [], [], [], []),
        4: ("Safe.", [], [], [], [], []),
    }
