"""Test chaining and alignment against quadratic implementations, and passage removal against exact n-gram matching."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimtide.llm import passages
from claimtide.llm.chaining import (
    GAP_COST,
    Anchor,
    align,
    score_chains,
    build_chains,
    edit_distance,
)
from claimtide.llm.passages import (
    MatchConfig,
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.helpers import rows
from tests.helpers import settings as session_settings
from tests.llm.corpus import (
    TextGenerator,
    documents,
    make_edge_case_documents,
    make_edge_case_records,
    words_of,
)

ANCHORS = st.builds(
    Anchor, st.integers(0, 200), st.integers(0, 200), st.integers(1, 20)
)
SEQUENCES = st.lists(st.integers(0, 2), min_size=1, max_size=40)


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_word in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[i + 1] + 1,
                    prev_row[i] + (left_word != right_word),
                )
            )
    return row[-1]


def find_repeated_words(texts, ngram_size=50):
    """Return (doc_id, word position) for every word in an n-gram that occurs in an earlier document."""
    first_doc_by_ngram, repeated = {}, set()
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(len(words) - ngram_size + 1):
            if (
                first_doc_by_ngram.setdefault(
                    tuple(words[start : start + ngram_size]), doc_id
                )
                < doc_id
            ):
                repeated.update(
                    (doc_id, pos) for pos in range(start, start + ngram_size)
                )
    return repeated


@settings(deadline=None, database=None)
@given(st.sets(ANCHORS, max_size=25).map(sorted))
def test_chain_scores_match_brute_force(anchors):
    def compute_gaps(earlier, later):
        return (
            later.start - earlier.start - earlier.length,
            later.source_start - earlier.source_start - earlier.length,
        )

    expected = []
    for anchor in anchors:
        candidates = [
            (score, compute_gaps(earlier, anchor))
            for score, earlier in zip(expected, anchors)
        ]
        gains = [
            score - GAP_COST * sum(gap) for score, gap in candidates if min(gap) >= 0
        ]
        expected.append(anchor.length + max([0, *gains]))
    assert score_chains(anchors)[0] == pytest.approx(expected)
    chains = build_chains(anchors)
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        min(compute_gaps(*pair)) >= 0
        for chain in chains
        for pair in zip(chain, chain[1:])
    )


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.sampled_from([0.6, 0.8, 1.0]))
def test_alignment_never_overestimates_similarity(text, source, min_similarity):
    assert edit_distance(text, source) == levenshtein(text, source)
    for alignment in align(
        text, source, [(start, start + 1) for start in range(0, 45, 5)], min_similarity
    ):
        assert (
            levenshtein(
                text[alignment.start : alignment.end],
                source[alignment.source_start : alignment.source_end],
            )
            <= alignment.edits
        )
        assert alignment.similarity >= min_similarity


def test_long_insertion_splits_alignment():
    source = list(range(2000))
    text = [*source[:1000], *range(5000, 5100), *source[1000:]]
    assert [
        alignment[:2] for alignment in align(text, source, [(0, 0), (1100, 1000)], 0.8)
    ] == [(0, 1000), (1100, 2100)]


@pytest.mark.parametrize("batch_rows", [3, 10_000])
def test_removes_all_exact_repeats_with_few_false_positives(
    spark, monkeypatch, batch_rows
):
    generator = TextGenerator()
    shared = [generator.line(count) for count in (20, 40, 50, 51, 120)]
    texts = ["stutter " * 30]
    texts += [
        f"{generator.line(30)} {shared[i % 5]} {generator.line(i)}" for i in range(40)
    ]
    texts += [
        texts[7].upper(),
        f"{shared[4]} {shared[2]} {shared[4]}",
        "stutter " * 70,
        "stutter " * 70,
    ]
    monkeypatch.setattr(passages, "_HOT_CHAINS", 5)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        deduplicated = (
            remove_repeated_passages(documents(spark, texts))
            .orderBy("doc_id")
            .collect()
        )
    removed = {
        (row.doc_id, pos)
        for row in deduplicated
        for passage in row.passages
        for pos in range(*passage[:2])
    }
    expected = find_repeated_words(texts)
    assert expected <= removed and len(removed) < 1.01 * len(expected)
    assert {doc_id for doc_id, _ in removed} == {doc_id for doc_id, _ in expected}
    for row, text in zip(deduplicated, texts, strict=True):
        assert row.text.split() == [
            word
            for pos, word in enumerate(text.split())
            if (row.doc_id, pos) not in removed
        ]
        assert row.removed_words == len(text.split()) - len(row.text.split())


def test_finds_passage_when_its_fragments_occur_earlier(spark):
    generator = TextGenerator("east")
    words = generator.words(60)
    fragments = [" ".join(words[start : start + 40]) for start in (0, 10, 20)]
    passage = " ".join(words)
    texts = [
        *fragments[:2],
        f"{fragments[2]} {generator.line(80)} {passage}",
        *fragments,
        f"before {passage} after",
    ]
    assert rows(find_repeated_passages(documents(spark, texts)).drop("checksum")) == [
        (6, 1, 61, 2, 120, 180, 1)
    ]


@pytest.mark.parametrize("in_one_document", [False, True])
def test_finds_edited_copy_when_its_unchanged_fragments_occur_earlier(
    spark, in_one_document
):
    generator = TextGenerator(seed=5)
    texts = []
    expected = []
    for length in (80, 120, 160) * 5:
        words = generator.words(length)
        fragments = [
            " ".join(
                [*generator.words(30), *words[pos : pos + 40], *generator.words(30)]
            )
            for pos in range(0, length, 40)
        ]
        edited = [
            "swapped" if pos and pos % 40 == 0 else word
            for pos, word in enumerate(words)
        ]
        texts += [
            *([" ".join(fragments)] if in_one_document else fragments),
            " ".join(words),
            " ".join(edited),
        ]
        expected.append((len(texts) - 1, 0, length, len(texts) - 2))
    assert not find_repeated_words(texts)
    passages_df = find_repeated_passages(documents(spark, texts))
    assert (
        rows(passages_df, "doc_id", "start_word", "end_word", "source_id") == expected
    )


def test_finds_passage_despite_edits_and_inserted_sentence(spark):
    generator = TextGenerator("south")
    words = generator.words(150)
    edited = [
        *words[:30],
        "swapped",
        *words[31:60],
        *words[62:90],
        *["new"] * 12,
        *words[90:120],
        "more",
        *words[120:],
    ]
    texts = [
        f"{generator.line(7)} {' '.join(words)} end",
        f" Él\tdijo:\n{' '.join(edited)}\n\nY  calló. ",
    ]
    assert not find_repeated_words(texts)
    deduplicated = (
        remove_repeated_passages(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.text for row in deduplicated] == [texts[0], " Él\tdijo:\nY  calló. "]
    assert deduplicated[1].passages == [
        (2, 163, 0, 7, 157, pytest.approx(1 - 16 / 161))
    ]


def apply_random_edits(generator, words, num_edits):
    """Apply ``num_edits`` random substitutions, insertions or deletions, skipping the first and last three words."""
    changes = dict.fromkeys(
        generator.random.sample(range(3, len(words) - 3), num_edits)
    )
    for pos in changes:
        changes[pos] = generator.random.choice([["swapped"], ["more", words[pos]], []])
    return [
        new_word
        for pos, word in enumerate(words)
        for new_word in changes.get(pos, [word])
    ]


@pytest.mark.parametrize("around", [0, 40])
def test_finds_edited_copies_that_meet_similarity_threshold(spark, monkeypatch, around):
    generator, texts, expected = TextGenerator(seed=7), [], {}
    for length, percent in [
        (length, percent) for length in (50, 60, 75, 100) for percent in (5, 10, 15, 20)
    ] * 10:
        words = generator.words(length)
        edited = apply_random_edits(generator, words, length * percent // 100)
        texts += [
            [*generator.words(around), *passage, *generator.words(around)]
            for passage in (words, edited)
        ]
        if (
            len(edited) >= 50
            and 1 - levenshtein(words, edited) / max(length, len(edited)) >= 0.8
        ):
            expected[len(texts) - 1] = range(around, around + len(edited))
    monkeypatch.setattr(passages, "_BUCKET_BYTES", 50_000, raising=False)
    actual = find_repeated_passages(
        documents(spark, [" ".join(text) for text in texts])
    ).collect()
    assert (
        len(expected) > 130 and set(expected) - {row.doc_id for row in actual} == set()
    )
    removed = {
        (row.doc_id, pos)
        for row in actual
        for pos in range(row.start_word, row.end_word)
    }
    copied = {
        (doc_id, pos) for doc_id, positions in expected.items() for pos in positions
    }
    assert len(copied - removed) < 0.01 * len(copied)
    for row in actual:
        matched = texts[row.doc_id][row.start_word : row.end_word]
        source = texts[row.source_id][row.source_start_word : row.source_end_word]
        assert len(matched) >= 50 and row.source_id == row.doc_id - 1
        assert (
            0.8
            <= row.similarity
            <= 1 - levenshtein(matched, source) / max(len(matched), len(source))
        )


def test_finds_successive_copies_with_every_fifth_word_changed(spark):
    generator = TextGenerator("south")
    texts = []
    expected = []
    for length in (50, 100, 1000):
        words = generator.words(length)
        texts.append(" ".join(words))
        for offset in (1, 2):
            words = [
                f"new{length}x{pos}" if pos % 5 == offset else word
                for pos, word in enumerate(words)
            ]
            expected.append((len(texts), 0, length, len(texts) - 1))
            texts.append(" ".join(words))
    passages_df = find_repeated_passages(documents(spark, texts))
    assert (
        rows(passages_df, "doc_id", "start_word", "end_word", "source_id") == expected
    )


def test_edge_case_rows_are_unchanged_and_long_text_is_fully_scanned(spark):
    suffix = " ".join(make_edge_case_records()[3][1].split()[-60:])
    edge_case_df = make_edge_case_documents(spark)
    quotes_df = documents(spark, [(8, suffix), (8, suffix), (None, suffix)])
    deduplicated_df = remove_repeated_passages(
        edge_case_df.unionByName(quotes_df, allowMissingColumns=True)
    )
    actual = rows(
        deduplicated_df, "doc_id", "text", "removed_words", F.size("passages")
    )
    assert actual[-2:] == [(8, "", 60, 1)] * 2
    assert (
        set(actual[:-2])
        == {(*row[:2], 0, 0) for row in [*make_edge_case_records(), (None, suffix)]}
        and len(actual) == 14
    )


def test_rejects_seeds_too_long_for_min_words():
    with pytest.raises(ValueError, match="shorter seeds"):
        MatchConfig(min_words=20)


def test_each_text_is_encoded_only_once(spark, monkeypatch):
    encoded_count = spark.sparkContext.accumulator(0)
    original_encode = passages._codes

    def encode_and_count(texts):
        encoded_count.add(len(texts))
        return original_encode(texts)

    monkeypatch.setattr(passages, "_codes", encode_and_count)
    text = " ".join(f"word{i}" for i in range(80))
    docs_df = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string")
    assert rows(
        find_repeated_passages(docs_df), "doc_id", "start_word", "end_word"
    ) == [(2, 0, 80)]
    assert encoded_count.value == 2
