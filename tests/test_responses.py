"""Test search response parsing. All response bodies, including malformed ones, are synthetic."""

from jobgauge.operators.responses import (
    flatten_responses,
    inspect_responses,
    summarize_responses,
    union_pulls,
)
from tests.tables import make_df, make_response

VALID_BODY = (
    '{"total": 2, "results": [{"id": 1, "company": {"display_name": "A\\n"}}, {}]}'
)

EXPECTED_OUTCOMES = {
    VALID_BODY: "ok",
    f"\n {VALID_BODY}\t": "ok",
    '{"results": [{"company": "Acme", "location": [1], "title": {}, "salary_min": "45k"}]}': "ok",
    '{"results": null, "results": [{}]}': "ok",
    '{"results": [{"company": {"display_name": "A", "x": 1, "x": 2}}, {"id": 2}]}': "ok",
    '{"mark": {"any": 1}, "results": [{"salary_min": {"x": 1, "x": 2}}]}': "ok",
    "{}": "empty",
    '{"results": []}': "empty",
    '{"Results": [{}], "nested": {"results": null}}': "empty",
    **dict.fromkeys(
        [
            None,
            "null",
            "7",
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            "<html>Back soon</html>",
            '{"results":[{"id":1}]}],"x":[1',
            '{"results":[{"id":1}]}],"closed":true} junk',
            '{"results":[{"id":1}]},{"mark":"0"}]} junk',
            '{}],"replies":[{},{"results":[{"id":1}]}',
            '{"results": null}',
            '{"results": ""}',
            '{"results": "[]"}',
            '{"results": {"id": 1}}',
            '{"results": [{}, 1]}',
            '{"results": [{}, ""]}',
            '{"results": [{}, null]}',
            '{"results": [[{}]]}',
            '{"results": [{},]}',
            "{'results': [{}]}",
            '{"results": [{"salary_min": NaN}]}',
            '{"results": [{"title": "a\\qb"}]}',
            '{"results": [{"title": "a\nb"}]}',
            f"{VALID_BODY} junk",
            f"{VALID_BODY}}}",
            f"{VALID_BODY}]}}",
            f"{VALID_BODY},{VALID_BODY}",
            f'{VALID_BODY},"more": 1',
            *[VALID_BODY[:length] for length in range(len(VALID_BODY))],
        ],
        "malformed",
    ),
}


def test_classifies_bodies_and_flattens_only_valid_responses(spark):
    bodies = list(EXPECTED_OUTCOMES)
    rows = [
        make_response(response_id, [], body=body)
        for response_id, body in enumerate(bodies)
    ]
    responses_df = make_df(spark, "search_responses", rows)
    summaries = summarize_responses(inspect_responses(responses_df)).collect()
    assert {
        bodies[row.response_id]: row.outcome for row in summaries
    } == EXPECTED_OUTCOMES

    advert_counts = dict(
        flatten_responses(responses_df).groupBy("response_id").count().collect()
    )
    assert advert_counts == {
        row.response_id: row.adverts for row in summaries if row.outcome == "ok"
    }


def test_type_mismatches_do_not_affect_other_advert_fields(spark):
    adverts = [
        {"id": 12, "salary_min": "45000", "salary_max": 5.5e4, "title": "Café 🚀"},
        {
            "id": "12",
            "salary_min": True,
            "salary_max": 1e22,
            "company": "Acme",
            "title": "",
        },
        {
            "id": None,
            "salary_min": [1],
            "salary_max": 7,
            "company": {"display_name": " Acme"},
        },
    ]
    flattened_df = flatten_responses(
        make_df(spark, "search_responses", [make_response(1, adverts)] * 2)
    )
    result_df = flattened_df.orderBy("result_pos")[
        "source_id", "salary_min", "salary_max", "company", "title"
    ]
    assert result_df.collect() == [
        ("12", None, 55000.0, None, "Café 🚀"),
        ("12", None, 1e22, None, ""),
        ("None", None, 7.0, " Acme", None),
    ]


def test_union_pulls_excludes_only_failed_requests(spark):
    statuses = [None, 200, 302, 399, 400, 599, 600]
    pull_dfs = [
        make_df(spark, "search_responses", [make_response(1, [], status=code)])
        for code in statuses
    ]
    assert sorted(row.status for row in union_pulls(*pull_dfs).collect()) == [
        200,
        302,
        399,
        600,
    ]
