"""Test document validation against a pure Python reference implementation of the same rules.

The corrupted payloads in this module are synthetic.
"""

import json
import os
import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from matchlake.functions.times import MAX_EPOCH
from matchlake.plans.staging import quarantine_match_payloads
from matchlake.plans.tables import load_match_facts
from matchlake.sources.documents import parse_and_validate
from matchlake.sources.layouts import BIGINT, BOOLEAN, EPOCH, INT, MATCH, TEXT
from tests.support.builders import make_player_entry, match
from tests.support.checks import collect_sorted

RANGES = {
    INT: range(-(2**31), 2**31),
    BIGINT: range(-(2**63), 2**63),
    EPOCH: range(MAX_EPOCH + 1),
}


def conforms_to_layout(value, layout) -> bool:
    if value is None or layout is TEXT:
        return True
    if isinstance(layout, dict):
        return isinstance(value, dict) and all(
            conforms_to_layout(value.get(k), v) for k, v in layout.items()
        )
    if isinstance(layout, list):
        return isinstance(value, list) and all(
            conforms_to_layout(element, layout[0]) for element in value
        )
    text = value if isinstance(value, str) else json.dumps(value)
    if layout is BOOLEAN:
        return text in ("true", "false")
    return bool(re.fullmatch("-?[0-9]+", text)) and int(text) in RANGES[layout]


def expected_reason(body: str | None) -> str | None:
    if not body:
        return "empty"
    try:
        document = json.loads(body, parse_constant=int)
    except ValueError:
        return "not_object"
    if not isinstance(document, dict):
        return "not_object"
    if document.get("match_id") is None:
        return "no_key"
    return None if conforms_to_layout(document, MATCH.layout) else "bad_value"


def collect_validated(spark, *bodies):
    table = pa.table({"raw_json": pa.array(bodies, pa.string())})
    return parse_and_validate(spark.createDataFrame(table), MATCH).collect()


def assert_rejection_reasons(spark, bodies):
    for row in collect_validated(spark, *bodies):
        assert row.reason == expected_reason(row.raw_json), row.raw_json


boundary_integers = st.sampled_from(
    [0, -1, 2**31 - 1, 2**31, -(2**31), 2**63 - 1, 2**63, MAX_EPOCH + 1]
)
json_scalars = st.one_of(
    st.none(),
    st.booleans(),
    boundary_integers,
    boundary_integers.map(str),
    st.floats(),
    st.text("-+07. e"),
)
values = st.one_of(
    json_scalars,
    st.lists(json_scalars, max_size=1),
    st.fixed_dictionaries({"kills": json_scalars}),
)
entries = st.dictionaries(
    st.sampled_from(["account_id", "kills", "name", "x"]), values, max_size=2
)
documents = st.fixed_dictionaries(
    {"match_id": st.one_of(st.just(1), st.just("1"), json_scalars)},
    optional={
        "start_time": boundary_integers,
        "radiant_win": st.sampled_from([True, "false", "yes", 0, None]),
        "teamfights": st.one_of(st.lists(values, max_size=2), json_scalars),
        "players": st.lists(
            st.one_of(entries, st.sampled_from([None, 1, []])), max_size=3
        ),
    },
)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(st.lists(documents, min_size=25, max_size=40))
def test_validation_matches_reference_on_generated_documents(
    spark, generated_documents
):
    assert_rejection_reasons(spark, map(json.dumps, generated_documents))


def test_validation_matches_reference_on_truncations_and_single_character_mutations(
    spark,
):
    body = '{"match_id":17,"teamfights":[{}],"players":[{"kills":"-2"},null],"radiant_win":true}'
    offsets = range(len(body) + 1)
    truncations = [body[:offset] for offset in offsets]
    mutations = [
        body[:offset] + char + body[offset + 1 :]
        for offset in offsets
        for char in '{}[]",:0 x'
    ]
    assert_rejection_reasons(spark, [None, *truncations, *mutations])


def test_rejects_json_injection_into_parsing_envelope(spark):
    suffixes = ["]", '],"closed":true}', '],"x":[1', '],"body":[{"match_id":2}']
    assert_rejection_reasons(spark, ['{"match_id":1}' + suffix for suffix in suffixes])


def test_quoted_and_unquoted_values_parse_identically(spark):
    unquoted = (
        '{"match_id":7,"radiant_win":false,"players":[{"kills":-3,"name":"5"},null]}'
    )
    quoted = '{"match_id":"007","radiant_win":"false","players":[{"kills":"-3","name":5},null]}'
    first, second = collect_validated(spark, unquoted, quoted)
    assert first.doc == second.doc
    assert (first.doc.match_id, first.doc.radiant_win, first.doc.players[0].kills) == (
        7,
        False,
        -3,
    )


def test_accepts_duplicate_json_keys(spark):
    (row,) = collect_validated(
        spark, '{"match_id":1,"duration":5,"duration":5,"x":{"a":1,"a":2}}'
    )
    assert (row.reason, row.doc.duration) == (None, 5)


def test_malformed_field_does_not_mask_other_invalid_values(spark):
    document = match(
        1,
        make_player_entry(1, kills="x"),
        make_player_entry(2, kills=1.5),
        teamfights=3,
        duration="",
    )
    (row,) = collect_validated(spark, json.dumps(document))
    assert sorted(row.bad_fields) == [
        "duration",
        "players.kills",
        "players.kills",
        "teamfights",
    ]


def test_reads_payloads_from_json_lines(spark, tmp_path):
    def make_json_line(match_id, duration):
        return json.dumps(match(match_id, duration=duration))

    lines_by_partition = {
        "batch_id=1/team_id=5": [
            make_json_line(1, 10),
            make_json_line(1, 10),
            '{"match_id": 2, "dur',
        ],
        "batch_id=2/team_id=6": [make_json_line(1, 99), make_json_line(2, 20)],
    }
    for partition, lines in lines_by_partition.items():
        path = tmp_path / "match_payloads.jsonl" / partition / "part.jsonl"
        path.parent.mkdir(parents=True)
        path.write_text("\n".join(lines))
    facts_df = load_match_facts(spark, str(tmp_path))
    assert collect_sorted(facts_df, "match_id", "duration") == [(1, 10), (2, 20)]
    rejected_df = quarantine_match_payloads(spark, str(tmp_path))
    assert collect_sorted(rejected_df, "batch_id", "team_id", "reason") == [
        (1, 5, "not_object")
    ]


def test_json_lines_within_batch_are_ordered_by_mtime_then_path(spark, tmp_path):
    payload_dir = tmp_path / "match_payloads.jsonl"
    payload_dir.mkdir()
    for duration, (filename, mtime) in enumerate([("m", 100), ("z", 100), ("a", 200)]):
        lines = [
            json.dumps(match(match_id, duration=duration)) for match_id in range(20)
        ]
        (payload_dir / filename).write_text("\n".join(lines))
        os.utime(payload_dir / filename, (mtime, mtime))
    assert (
        collect_sorted(load_match_facts(spark, str(tmp_path)), "duration")
        == [(0,)] * 20
    )
