"""Line and paragraph deduplication keeps only the first occurrence."""

import re
import unicodedata
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from cabledger.llm import queries
from cabledger.llm.repeated_lines import remove_repeated_units
from cabledger.sources.tables import create_small_df, get_table_path
from tests.compare import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_prose,
    read_sample_texts,
    with_conflicting_columns,
)

LINE = "The first line has ten words in it, no more."
CLAUSE_DELIMITERS = set(",.:;!?")


def test_line_deduplication_matches_brute_force(spark, sample_base):
    texts = read_sample_texts(sample_base) | dict(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_prose(1, 200_000), generate_prose(1, 900)],
            10**6,
        )
    )
    actual = collect_by_id(
        remove_repeated_units(make_documents_df(spark, texts.items()), min_words=1)
    )
    seen = set()
    for doc_id, text in sorted(texts.items()):
        expected_lines = []
        for line in (text or "").replace("\n", "\n￿").split("￿"):
            words = tuple(line.casefold().split())
            if not words or words not in seen:
                expected_lines.append(line)
            seen.add(words)
        assert (actual[doc_id].text or "").split() == "".join(expected_lines).split()
        assert len(text or "") - len(actual[doc_id].text or "") == sum(
            end - start for start, end in actual[doc_id].spans
        )


def reference_split_clauses(text, start, end):
    boundaries = [
        end - len(text[pos + 1 : end].lstrip())
        for pos in range(max(start, 12), end)
        if text[pos] in CLAUSE_DELIMITERS
        and CLAUSE_DELIMITERS.isdisjoint(text[pos - 12 : pos])
        and re.match(r"\s+\S", text[pos + 1 : end])
    ]
    return [
        text[left:right]
        for left, right in zip([start, *boundaries], [*boundaries, end])
    ]


def test_query_line_and_passage_deduplication_matches_brute_force(spark, sample_base):
    def tokenize(fragment):
        return tuple(unicodedata.normalize("NFKC", fragment).casefold().split())

    actual = collect_by_id(queries.repeated_line_removal(spark, sample_base))
    seen_lines, seen_fragments = set(), set()
    for doc_id, text in sorted(read_sample_texts(sample_base).items()):
        flagged_clauses, expected_clauses = [], []
        for line in re.finditer(r"(?m)^.*\S.*\n?", text or ""):
            is_duplicate_line = tokenize(line[0]) in seen_lines
            for clause in reference_split_clauses(text, *line.span()):
                flagged_clauses.append(
                    (
                        is_duplicate_line or tokenize(clause) in seen_fragments,
                        is_duplicate_line,
                        clause,
                    )
                )
                seen_fragments.add(tokenize(clause))
            seen_lines.add(tokenize(line[0]))
            seen_fragments.add(tokenize(line[0]))
        for is_repeated, group in groupby(flagged_clauses, lambda entry: entry[0]):
            run = list(group)
            if not is_repeated or sum(len(clause.split()) for *_, clause in run) < 20:
                expected_clauses += [
                    clause
                    for _, is_duplicate_line, clause in run
                    if not is_duplicate_line
                ]
        assert (actual[doc_id].text or "").split() == "".join(expected_clauses).split()


def test_query_keeps_first_occurrence_of_short_line_matching_earlier_clause(
    spark, tmp_path
):
    texts = {
        1: "Here is the whole story. Read more",
        2: "A\nRead more\nB",
        3: "C\nread  MORE\nD\nYes.",
        4: "Yes.\nE",
    }
    make_documents_df(spark, texts.items()).write.parquet(
        get_table_path(str(tmp_path), "documents")
    )
    actual = dict(
        collect_sorted(
            queries.repeated_line_removal(spark, str(tmp_path)), "doc_id", "text"
        )
    )
    assert actual == texts | {3: "C\nD\nYes.", 4: "E"}


def test_units_are_normalised_and_offsets_refer_to_original_text(spark):
    line_variant = "  THE ﬁrst   line has ten words in it, no more.\r\n"
    docs_df = make_documents_df(
        spark, [(1, f"Yes.\n{LINE}\n{LINE}"), (2, f"Yes.\n😀\n{line_variant}End")]
    )
    actual = collect_by_id(remove_repeated_units(docs_df))
    assert (actual[1].text, actual[1].n_units, actual[1].n_removed) == (
        f"Yes.\n{LINE}\n",
        3,
        1,
    )
    assert (actual[2].text, [span[:] for span in actual[2].spans]) == (
        "😀\nEnd",
        [(0, 5), (7, 7 + len(line_variant))],
    )
    min_words_results = collect_by_id(remove_repeated_units(docs_df, min_words=10))
    assert (min_words_results[2].text, min_words_results[2].spans[0][:]) == (
        "Yes.\n😀\nEnd",
        (7, 7 + len(line_variant)),
    )


def test_consecutive_short_lines_count_together_towards_min_words(spark):
    multiline_text = LINE.replace(" ", "\n")
    assert collect_sorted(
        remove_repeated_units(
            make_documents_df(
                spark, [(1, multiline_text), (2, f"New\n{multiline_text}")]
            ),
            min_words=10,
        ),
        "text",
    ) == [("New\n",), (multiline_text,)]


def test_paragraph_matching_ignores_line_wrapping(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, f"One\n\n{LINE}"),
            (2, LINE.replace(" ten ", "\nten ") + "\n \nTwo"),
            (3, f"{LINE}\nThree"),
        ],
    )
    assert collect_sorted(
        remove_repeated_units(docs_df, "paragraph"), "doc_id", "n_removed"
    ) == [(1, 0), (2, 1), (3, 0)]
    with pytest.raises(ValueError, match="unit must be"):
        remove_repeated_units(docs_df, "chapter")


def test_removes_inline_duplicate_passage_and_preserves_surrounding_text(spark):
    passage = generate_prose(1, 63).replace("\n", " ")
    first_clause, rest = passage.split(". ", 1)
    texts = {
        1: f"Seen here first: {passage} And so it ends.",
        2: f"Now {passage}\nThe next line is new.",
        3: f"{passage.upper()} Only this stays.",
        4: f"One sentence is too little. {first_clause}. So nothing goes.",
        5: generate_prose(2, 500),
    }
    actual = collect_by_id(
        remove_repeated_units(make_documents_df(spark, texts.items()), passage_words=20)
    )
    assert {doc_id: row.text for doc_id, row in actual.items()} == texts | {
        2: f"Now {first_clause}. \nThe next line is new.",
        3: "Only this stays.",
    }
    assert (
        actual[2].n_units,
        actual[2].n_removed,
        texts[2][slice(*actual[2].spans[0])],
    ) == (2, 1, rest)
    assert (
        remove_repeated_units(make_documents_df(spark, texts.items()))
        .filter("n_removed > 0")
        .isEmpty()
    )


def test_passage_removal_extends_line_removal_and_drops_only_seen_words(
    spark, sample_base
):
    texts = read_sample_texts(sample_base) | dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_prose(1, 200_000),
                "So " + generate_prose(1, 26),
            ],
            10**6,
        )
    )
    docs_df = make_documents_df(spark, texts.items())
    line_results = collect_by_id(remove_repeated_units(docs_df))
    passage_results = collect_by_id(remove_repeated_units(docs_df, passage_words=20))
    assert sum(row.n_removed for row in passage_results.values()) > sum(
        row.n_removed for row in line_results.values()
    )
    seen = set()
    for doc_id, text in sorted(texts.items()):
        spans = passage_results[doc_id].spans
        assert all(
            any(start <= line_start and line_end <= end for start, end in spans)
            for line_start, line_end in line_results[doc_id].spans
        )
        seen.update((passage_results[doc_id].text or "").casefold().split())
        assert all(
            seen.issuperset(text[start:end].casefold().split()) for start, end in spans
        )


def test_keeps_lowest_rank_and_breaks_ties_by_smallest_id(spark):
    docs_df = create_small_df(
        spark,
        [(1, LINE, None), (2, LINE, 9), (3, LINE, 5), (4, LINE, 5)],
        "doc_id int, text string, rank int",
    )
    assert collect_sorted(
        remove_repeated_units(docs_df, rank=col("rank")).filter("n_removed = 0"),
        "doc_id",
    ) == [(3,)]


def test_line_shared_by_all_documents_is_kept_once(spark, no_broadcast):
    result_df = remove_repeated_units(
        make_documents_df(
            spark, ((doc_id, f"{doc_id}\n{LINE}") for doc_id in range(1000))
        )
    )
    assert collect_sorted(result_df, "doc_id", "n_removed") == [
        (doc_id, int(doc_id > 0)) for doc_id in range(1000)
    ]


def test_handles_null_and_duplicate_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, LINE), (1, LINE), (1, LINE), (2, LINE), (3, None)]
        ),
        "starts",
        "digest",
        "spans",
    )
    assert collect_sorted(
        remove_repeated_units(docs_df), "doc_id", "text", "starts"
    ) == [
        (None, LINE, "mine"),
        (1, LINE, "mine"),
        (1, LINE, "mine"),
        (2, "", "mine"),
        (3, None, "mine"),
    ]
    assert remove_repeated_units(make_documents_df(spark, [])).collect() == []
