"""Tests for line deduplication against a brute-force pairwise comparison."""

import itertools
import random
import string
from functools import cache

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, expr, least, lit

from fairskies.llm import line_buckets, line_dedup
from fairskies.llm.edit_distance import char_parities, edit_distance, encode_fixed_width
from fairskies.llm.line_dedup import (
    LineDedupConfig,
    deduplicate_lines,
    drop_repeated_lines,
    find_similar_lines,
)
from tests.builders import frame
from tests.comparing import get_physical_plan, values
from tests.llm.corpora import documents, apply_random_edits, generate_text


@cache
def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def is_near_duplicate(left: str, right: str, config: LineDedupConfig) -> bool:
    if not (left.strip() and right.strip()):
        return False
    max_edits = (
        config.max_edits if min(len(left), len(right)) >= config.min_chars else 0
    )
    return (
        abs(len(left) - len(right)) <= max_edits
        and levenshtein(left, right) <= max_edits
    )


@pytest.mark.parametrize("limit", [0, 1, 3, 9])
def test_banded_edit_distance_matches_levenshtein(spark, limit):
    rng = random.Random(limit)
    originals = [
        "".join(rng.choices("abé😀", k=rng.randrange(90))) for _ in range(1500)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randrange(limit + 4), "abé😀"))
        for text in originals
    ]
    distances_df = frame(spark, pairs, "left string, right string").select(
        edit_distance(
            encode_fixed_width(col("left")), encode_fixed_width(col("right")), limit
        ).alias("banded"),
        least(F.levenshtein("left", "right"), lit(limit + 1)),
    )
    assert set(values(distances_df)) == {
        (distance, distance) for distance in range(limit + 2)
    }


def test_each_edit_flips_at_most_two_parity_bits(spark):
    pairs = [
        ("", ""),
        ("abc", "cba"),
        ("abc", "ab"),
        ("a?😀", "a?é"),
        ("", "?"),
        ("abcd", "efgh"),
    ]
    n_flipped = bit_count(
        char_parities(col("left")).bitwiseXOR(char_parities(col("right")))
    )
    result_df = frame(spark, pairs, "left string, right string").withColumn(
        "n_flipped", n_flipped
    )
    assert values(result_df) == sorted(
        (*pair, count) for pair, count in zip(pairs, [0, 0, 1, 2, 1, 8])
    )


@pytest.mark.parametrize(
    "matching", [LineDedupConfig(), LineDedupConfig(max_edits=4, min_chars=3)], ids=str
)
def test_dedup_and_similar_pairs_match_brute_force(spark, monkeypatch, matching):
    monkeypatch.setattr(line_dedup, "TILE_CHARS", 200)
    rng = random.Random(1)
    bases = [
        generate_text(rng, 40)[: matching.min_chars * factor]
        for factor in (1, 2, 3, 4, 5, 7)
    ]
    variants = [
        apply_random_edits(rng, base, rng.randrange(6))
        for base in bases
        for _ in range(40)
    ] + ["", " "] * 5
    rng.shuffle(variants)
    texts = [variants[start : start + 5] for start in range(0, len(variants), 5)]

    first_seen, expected = {}, []
    for doc_id, lines in enumerate(texts):
        retained, n_exact = [], 0
        for line_number, line in enumerate(lines):
            n_exact += line in first_seen and bool(line.strip())
            retained += (
                []
                if any(
                    is_near_duplicate(earlier, line, matching) for earlier in first_seen
                )
                else [line]
            )
            first_seen.setdefault(line, (doc_id, line_number))
        expected.append(
            (
                doc_id,
                "\n".join(retained),
                len(lines),
                n_exact,
                len(lines) - len(retained) - n_exact,
            )
        )
    expected_pairs = [
        (first_seen[b], first_seen[a])
        for a, b in itertools.combinations(first_seen, 2)
        if is_near_duplicate(a, b, matching)
    ]

    docs_df = documents(spark, list(map("\n".join, texts)))
    assert values(deduplicate_lines(docs_df, matching)) == expected
    assert len(expected_pairs) > 200 and values(
        find_similar_lines(docs_df, matching)
    ) == sorted(expected_pairs)


def test_removes_short_exact_duplicates_and_preserves_blank_lines(spark):
    blanks = f"\n\t\n{' ' * 40}"
    docs_df = documents(
        spark, [f"Menu\n{blanks}\n*\nMenu", f"*\n{blanks}\nMenus", "Menu\n\n*", blanks]
    )
    retained = [
        (0, f"Menu\n{blanks}\n*", 6, 1, 0),
        (1, f"{blanks}\nMenus", 5, 1, 0),
        (3, blanks, 3, 0, 0),
    ]
    assert values(deduplicate_lines(docs_df)) == sorted([*retained, (2, "", 3, 2, 0)])
    assert values(drop_repeated_lines(docs_df)) == [row[:2] for row in retained]


def test_fuzzy_matching_allows_three_edits_for_lines_of_at_least_sixteen_chars(spark):
    rng = random.Random(5)
    bases = [
        "".join(rng.choices(string.ascii_letters, k=length))
        for length in range(16, 100)
    ]
    retained = [
        "All rights reserved.",
        "Fifteen letters",
        "Fifteen letters!",
        *bases,
        *(f"####{base}" for base in bases),
    ]
    duplicates = [
        "All rights reserved",
        *(f"{base[:2]}+{base[2:9]}+{base[9:]}+" for base in bases),
    ]
    assert values(drop_repeated_lines(documents(spark, retained + duplicates))) == list(
        enumerate(retained)
    )


def generate_templated_lines(rng: random.Random, count: int) -> list[str]:
    """Generate equal-length lines with a common prefix and a random code in the middle or at the end."""
    suffixes = "number {}, which we have sent", "which is now late, as code {}"
    codes = ("".join(rng.choices(string.ascii_letters, k=16)) for _ in range(count))
    return [
        f"Thank you for your order, {rng.choice(suffixes).format(code)}"
        for code in codes
    ]


def test_splitting_skewed_buckets_preserves_all_similar_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_buckets, "CROWDED_COMPARISONS", 4)
    rng = random.Random(3)
    bases = generate_templated_lines(rng, 80)
    lines = list(
        dict.fromkeys(
            apply_random_edits(rng, base, n_edits)
            for n_edits in range(5)
            for base in bases
        )
    )
    lines_df = frame(spark, list(enumerate(lines)), "id bigint, line string")
    join_condition = expr("earlier_id < id AND levenshtein(line, earlier, 3) >= 0")
    pairs_df = lines_df.join(lines_df.toDF("earlier_id", "earlier"), join_condition)
    expected = [
        ((later, 0), (earlier, 0))
        for later, earlier in values(pairs_df, "id", "earlier_id")
    ]
    assert (
        len(expected) > 250
        and values(find_similar_lines(documents(spark, lines))) == expected
    )


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    lines = generate_templated_lines(rng, 1_200)
    duplicates = [apply_random_edits(rng, line, 3) for line in lines[::60]]

    def split_and_check_pair_count(*args):
        entries_df = line_buckets.divide_crowded(*args)
        assert (
            entries_df.filter("probing").agg(F.sum("n_members")).first()[0]
            < len(lines) ** 2 / 100
        )
        return entries_df

    monkeypatch.setattr(line_dedup, "divide_crowded", split_and_check_pair_count)
    assert values(drop_repeated_lines(documents(spark, lines + duplicates))) == list(
        enumerate(lines)
    )


def test_line_probes_each_shared_segment_once_regardless_of_variant_lengths(
    spark, monkeypatch
):
    rng = random.Random(7)
    base = "".join(rng.choices(string.ascii_letters, k=160))
    insertions = (
        "".join(rng.choices(string.ascii_letters, k=rng.randrange(1, 15)))
        for _ in range(200)
    )
    lines = list(
        dict.fromkeys(base[:70] + insertion + base[70:] for insertion in insertions)
    )

    def check_probe_count_and_split(entries_df, *args):
        assert len(lines) < entries_df.filter("probing").count() <= 4 * len(lines)
        return line_buckets.divide_crowded(entries_df, *args)

    monkeypatch.setattr(line_dedup, "divide_crowded", check_probe_count_and_split)
    lines_df = frame(spark, list(enumerate(lines)), "id bigint, line string")
    join_condition = expr("earlier_id < id AND levenshtein(line, earlier, 3) >= 0")
    expected = values(
        lines_df.join(
            lines_df.toDF("earlier_id", "earlier"), join_condition, "left_anti"
        )
    )
    assert (
        len(expected) < len(lines)
        and values(drop_repeated_lines(documents(spark, lines))) == expected
    )


def test_unmatched_lines_of_split_bucket_are_computed_once(spark, monkeypatch):
    monkeypatch.setattr(line_buckets, "CROWDED_COMPARISONS", 16)
    lines = generate_templated_lines(random.Random(8), 40)
    plans = []

    def split_spy(entries_df, texts_df, max_edits, stage, find_unmatched):
        def find_unmatched_spy(sub_buckets_df):
            plans.append(
                get_physical_plan(unmatched_df := find_unmatched(sub_buckets_df))
            )
            return unmatched_df

        return line_buckets.divide_crowded(
            entries_df, texts_df, max_edits, stage, find_unmatched_spy
        )

    monkeypatch.setattr(line_dedup, "divide_crowded", split_spy)
    assert values(
        drop_repeated_lines(documents(spark, [*lines, f"{lines[-1]}!"]))
    ) == list(enumerate(lines))
    assert plans and not any("Join" in plan for plan in plans)


def test_drops_only_documents_emptied_by_dedup_and_uses_no_python_udfs(
    spark, monkeypatch
):
    plans = []
    write_parquet = type(spark.range(0).write).parquet
    monkeypatch.setattr(
        type(spark.range(0).write),
        "parquet",
        lambda self, path: (
            plans.append(get_physical_plan(self._df)),
            write_parquet(self, path),
        ),
    )
    line = generate_text(random.Random(2), 30_000)
    docs_df = documents(
        spark,
        [
            f"{line}\n{line}",
            f"\n{line[:90_000]}!{line[90_000:]}?\n",
            f"Hi\n{line}",
            None,
            "",
            " ",
        ],
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert values(deduplicated_df) == [
        (0, line),
        (2, "Hi"),
        (3, None),
        (4, ""),
        (5, " "),
    ]
    assert plans and not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(deduplicated_df)]
        for keyword in ("Python", "InArrow")
    )


def test_document_with_many_lines_is_deduplicated_in_linear_time(spark):
    rng = random.Random(6)
    lines = ["".join(rng.choices(string.ascii_letters, k=18)) for _ in range(100_000)]
    assert values(drop_repeated_lines(documents(spark, ["\n".join(lines * 2)]))) == [
        (0, "\n".join(lines))
    ]


def test_many_short_near_duplicates_avoid_all_pairs_comparison(spark):
    lines = [f"line number {number:06}" for number in range(100_000)]
    deduplicated_df = deduplicate_lines(documents(spark, ["\n".join(lines * 2)]))
    assert values(deduplicated_df) == [(0, lines[0], 200_000, 100_000, 99_999)]
