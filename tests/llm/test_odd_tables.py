"""Tests for every query and stage on nulls, duplicates, column conflicts and empty tables, plus end-to-end runs."""

import random
import textwrap
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fairskies.llm.__main__ import main
from fairskies.llm.inputs import read_table
from fairskies.llm.queries import QUERIES
from tests.builders import build_arrow_table
from tests.comparing import values
from tests.llm.corpora import generate_text

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, html string, url string",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = "row count score label kept length start piece ids offset line place lines near payload data n_words".split()


def on_documents(stage, spark, data_dir):
    return stage(spark, read_table(spark, data_dir, "documents"), data_dir)


JOBS = {query.__name__: query for query in QUERIES}
JOBS |= {name: partial(on_documents, stage) for name, stage in corpus_pipeline.STAGES}


def write_tables(folder, extra_columns=(), **tables) -> str:
    for name, schema in SCHEMAS.items():
        columns = [field.split()[0] for field in schema.split(", ")]
        table = build_arrow_table(
            [dict(zip(columns, row)) for row in tables.get(name, [])], schema
        )
        for column in extra_columns:
            table = table.append_column(
                column, pa.array(["extra"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[tuple[str, str], Future]:
    """Run every job on edge-case and empty tables, concurrently because a single job leaves most cores idle."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 30)
    long_text = generate_text(rng, 120_000)
    texts = [
        (1, None),
        (2, duplicate_text),
        (2, duplicate_text),
        (3, "lesser"),
        (3, "the greater text"),
        (3, None),
        (None, "no id"),
    ]
    texts += [(4, long_text), (5, "z" * 30_000)]
    data_dirs = {
        "odd": write_tables(
            tmp_path_factory.mktemp("odd"),
            CONFLICTING_COLUMNS,
            documents=texts,
            pages=texts,
            labels=[
                (1, None, None),
                (2, 1, 0),
                (2, 1, 0),
                (3, 0, 7),
                (4, 1, 0),
                (None, 1, 1),
                (99, 1, 1),
            ],
            benchmark=[
                (1, None),
                (None, duplicate_text),
                (2, "an item that is nowhere"),
                (2, "an item that is nowhere"),
            ],
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), CONFLICTING_COLUMNS),
    }

    def run_job(name: str, dataset: str) -> pa.Table:
        return JOBS[name](spark, data_dirs[dataset]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {
            (name, dataset): pool.submit(run_job, name, dataset)
            for name in JOBS
            for dataset in data_dirs
        }


@pytest.mark.parametrize("name", JOBS)
def test_output_ids_are_unique_and_empty_input_gives_empty_output(results, name):
    edge_case = results[name, "odd"].result()
    empty = results[name, "empty"].result()
    assert (
        len(empty) == 0
        and empty.schema.names == edge_case.schema.names
        and empty.schema.types == edge_case.schema.types
    )
    assert len(set(edge_case.schema.names)) == edge_case.num_columns
    ids = [
        row[edge_case.schema.names[0]]
        for row in edge_case.to_pylist()
        if row.get("piece") in (None, 0, "extra")
    ]
    assert sorted(ids) == [1, 2, 3, 4, 5]


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_preserves_columns_and_keeps_max_text_per_id(results, name):
    output = results[name, "odd"].result().sort_by("doc_id")
    assert output.schema.names == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        *CONFLICTING_COLUMNS,
    ]
    assert {
        value for column in CONFLICTING_COLUMNS for value in output[column].to_pylist()
    } == {"extra"}
    assert [output["text"][row].as_py() for row in (0, 2)] == [None, "the greater text"]


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(2)
    benchmark_text = generate_text(rng, 25)
    footer = generate_text(rng, 12)
    # The toxic word is synthetic. The wrapped passage shares no line with its original, so only MinHash detects it.
    texts = {
        n: generate_text(rng, 20) + (" zorgbrain" if n % 4 == 0 else "")
        for n in range(200)
    }
    passage = generate_text(rng, 100)
    texts |= {201: texts[1], 202: footer, 203: f"hello\n{footer}!"}
    texts |= {
        205: passage,
        206: f"{textwrap.fill(passage)}\nend",
        207: f"see {benchmark_text}",
    }
    labels = [(n, 1, int(n % 4 == 0)) for n in range(160)]
    data_dir = write_tables(
        tmp_path,
        documents=list(texts.items()),
        labels=labels,
        benchmark=[(1, benchmark_text)],
    )

    lengths = dict(values(corpus_pipeline.run(spark, data_dir), "doc_id", "length"))
    assert list(lengths) == [*(n for n in range(200) if n % 4), 202, 203, 205]
    assert lengths[203] == 2


def test_cli_writes_query_output(spark, tmp_path):
    data_dir = write_tables(tmp_path, documents=[(1, "a few words")])
    main(
        [
            "quality_verdicts",
            "--data-dir",
            data_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "result")), "n_words", "kept") == [
        (3, False)
    ]
