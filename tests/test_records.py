"""Tests for semi-structured records whose keys vary by row. All pages are synthetic."""

import json

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, map_keys, size, struct, to_json

from reelmill.functions.cells import (
    as_list,
    as_string,
    join_list,
    kind_of,
    parse_json_as,
)
from reelmill.functions.records import (
    RECORD_TYPE,
    nest_keys,
    matches_key_conditions,
    merge_aliases,
)
from reelmill.operators.columns import sanitize_column_names
from reelmill.operators.records import parse_records, profile_keys, records_to_table
from reelmill.plans.wiki import queries
from reelmill.plans.wiki.cleaning import clean_wiki_records
from reelmill.plans.wiki.fields import ALIASES
from tests.odd_tables import add_row_numbers, page, write_tables
from tests.support import (
    apply_column_function,
    assert_same_rows,
    create_df,
    table_to_rows,
    run_sql,
)


def apply_to_records(spark, func, records: list[dict]) -> list:
    return apply_column_function(
        spark,
        lambda text: func(parse_json_as(text, RECORD_TYPE)),
        list(map(json.dumps, records)),
    )


def transform_records(spark, func, records: list[dict]) -> list[dict]:
    return list(
        map(
            json.loads,
            apply_to_records(spark, lambda record: to_json(func(record)), records),
        )
    )


def create_records_df(spark, json_strings: list[str]):
    return parse_records(
        create_df(
            spark, add_row_numbers(json_strings), "record_no bigint, text string"
        ),
        "text",
    )


def test_cells_preserve_json_type(spark):
    def apply_accessors(record):
        return struct(
            *(
                accessor(record["k"])
                for accessor in (kind_of, as_string, as_list, join_list)
            )
        )

    records = [
        {"k": '["a"]'},
        {"k": ["a", "", "b"]},
        {"k": []},
        {"k": 1},
        {"k": None},
        {},
    ]
    assert list(map(tuple, apply_to_records(spark, apply_accessors, records))) == [
        ("string", '["a"]', ['["a"]'], '["a"]'),
        ("list", None, ["a", "", "b"], "a  b"),
        ("list", None, [], ""),
        ("number", None, None, None),
        ("null", None, None, None),
        (None, None, None, None),
    ]


def test_parses_only_well_formed_json_objects(spark):
    json_strings = [
        ' {"a": 1} ',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}, {"b": 2}',
        "{'a': 1}",
        '[{"a": 1}]',
        '{"a"',
        "3",
        "",
    ]
    parsed_df = create_records_df(spark, json_strings).filter(col("record").isNotNull())
    assert [row.record_no for row in parsed_df.collect()] == [1]


def test_key_with_json_null_counts_as_present(spark):
    def predicate(record):
        return matches_key_conditions(
            record, any_of=["a", "b"], all_of=["c"], none_of=["d"]
        )

    records = [
        {"b": None, "c": None},
        {"a": 1, "c": 1, "d": None},
        {"A": 1, "c": 1},
        {"a": 1},
    ]
    assert apply_to_records(spark, predicate, records) == [True, False, False, False]


def test_aliases_merge_by_priority(spark):
    records = [
        {"Writer(s)": "A", "Story by": "B", "Written by": "C", "other": 1},
        {"Release date": "A", "Release Date": "B", "Released": None},
        {"Country": ["A"]},
    ]
    assert transform_records(
        spark, lambda record: merge_aliases(record, ALIASES), records
    ) == [
        {"Writer(s)": "C", "other": 1},
        {"Release date": None},
        {"Country": ["A"]},
    ]


def test_nest_keys_omits_empty_nested_object(spark):
    records = [{"a": "1", "b": None, "c": 3}, {"c": 3}, {"a": "1", "folded": "old"}]
    assert transform_records(
        spark, lambda record: nest_keys(record, ["a", "b"], "folded"), records
    ) == [
        {"c": 3, "folded": {"a": "1", "b": None}},
        {"c": 3},
        {"folded": {"a": "1"}},
    ]


def test_sanitized_column_names_are_unique_ignoring_case():
    names = sanitize_column_names(
        ["budget", "Budget", "budget_2", "Writer(s)", "No. `x`", "Été", "3D", "", "名"],
        taken=["FIELD"],
    )
    assert names == {
        "": "field_2",
        "3D": "field_3d",
        "Budget": "budget",
        "No. `x`": "no_x",
        "Writer(s)": "writers",
        "budget": "budget_2",
        "budget_2": "budget_2_2",
        "Été": "ete",
        "名": "field_3",
    }


def test_records_to_table_infers_narrowest_type(spark):
    records_df = create_records_df(
        spark,
        [
            '{"s": "x", "l": "x", "n": 1, "m": 1}',
            '{"s": null, "l": [], "m": "1"}',
            "oops",
        ],
    )
    wide_df = records_to_table(records_df, profile_keys(records_df, "record_no"))
    assert wide_df.dtypes[1:] == [
        ("l", "array<string>"),
        ("m", "string"),
        ("n", "bigint"),
        ("s", "string"),
    ]
    assert_same_rows(
        wide_df.collect(),
        [(1, ["x"], "1", 1, "x"), (4, [], '"1"', None, None), (7, *[None] * 4)],
    )
    with pytest.raises(ValueError, match="more than 3 columns"):
        records_to_table(
            records_df, profile_keys(records_df, "record_no"), max_columns=3
        )


def test_wide_table_preserves_all_values(spark, data_dir):
    wide_df = queries.widen_wiki_records(spark, data_dir)
    keys = [field.metadata["comment"] for field in wide_df.schema[1:]]

    def normalize(record: dict) -> dict:
        return {
            key: cell if isinstance(cell, list) else [cell]
            for key, cell in record.items()
            if cell is not None
        }

    actual = {row[0]: normalize(dict(zip(keys, row[1:]))) for row in wide_df.collect()}
    raw_records = {
        record_no: json.loads(text)
        for record_no, text in table_to_rows(run_sql("FROM wiki_records", data_dir))
    }
    assert actual == {
        record_no: normalize(record) for record_no, record in raw_records.items()
    }
    assert set(keys) == {key for record in raw_records.values() for key in record}


def test_keeps_only_fields_below_ninety_percent_null(spark, tmp_path):
    pages = [
        page(0, Twice="x", Once="x", French="Un"),
        page(1, Twice=["y"], Once=None, Polish="Dwa"),
    ]
    pages += [page(page_no) for page_no in range(2, 10)] + [
        page(2, Once="only in a later copy")
    ]
    input_dir = write_tables(tmp_path, wiki_records=add_row_numbers(pages))

    queries.prune_sparse_fields(spark, input_dir, f"{tmp_path}/dense")
    dense_df = spark.read.parquet(f"{tmp_path}/dense")
    assert set(dense_df.columns) == {
        "record_no",
        "director",
        "twice",
        "alt_titles",
        "imdb_id",
        "imdb_link",
        "title",
    }

    standard_df = queries.clean_wiki_records(spark, input_dir, f"{tmp_path}/clean")
    full_df = spark.read.parquet(f"{tmp_path}/clean").orderBy("record_no")
    assert full_df.columns == [*standard_df.columns, "twice", "alt_titles"]
    assert full_df.select("budget", "twice", "alt_titles").first() == (
        None,
        ["x"],
        '{"French":"Un"}',
    )


def test_alt_titles_are_written_as_single_map_column(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, wiki_records=add_row_numbers([page(1, French="Un"), page(2)])
    )
    queries.fold_alt_titles(spark, input_dir, f"{tmp_path}/folded")
    saved_df = spark.read.parquet(f"{tmp_path}/folded").select(
        "record_no", map_keys("alt_titles"), size("record")
    )
    assert_same_rows(saved_df.collect(), [(1, ["French"], 3), (4, None, 3)])


def test_strict_cleaning_ignores_dropped_duplicates(spark):
    valid_page = page(1, Budget="$1 million")
    invalid_page = page(1, Budget="$1.234.567")
    assert (
        clean_wiki_records(
            create_records_df(spark, [valid_page, invalid_page]), strict=True
        )
        .first()
        .budget
        == 1e6
    )
    with pytest.raises(SparkRuntimeException, match="several dots"):
        clean_wiki_records(
            create_records_df(spark, [invalid_page, valid_page]), strict=True
        ).collect()
