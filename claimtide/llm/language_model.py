"""Document scoring with a recurrent language model trained on the corpus itself.

Texts are tokenized on ASCII whitespace, with A-Z lowercased and an end token appended. The network in
:mod:`claimtide.llm.gru` predicts symbols: the most frequent tokens each get a dedicated symbol, and the rest are
grouped by prefix, with one symbol per group. Within a group, a token's probability is proportional to its count in the
training corpus, with additive smoothing: 0.5 is added to every count and 0.5 is reserved for unknown tokens. The counts
stay in a DataFrame regardless of vocabulary size.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimtide.llm.arrays import lengths_to_offsets, find_run_offsets, sum_segments
from claimtide.llm.batches import (
    CHUNK_BYTES,
    chunk_slices,
    iter_chunks,
    apply_text_udf,
    to_list_array,
    sanitize_text,
    to_struct_array,
)
from claimtide.llm.gru import Network, Trainer
from claimtide.llm.words import tokenize_whitespace
from claimtide.runtime.scratch import materialize

_END_SYMBOL = 0
_TOKEN_GROUPS = 256
_PSEUDOCOUNT = 0.5

# The network is fastest when it can batch thousands of documents across its lanes.
_NETWORK_CHUNK_BYTES = 32 * CHUNK_BYTES

_PARTIAL_SCORE_TYPE = pa.struct(
    {
        "n_tokens": pa.int64(),
        "common_logs": pa.float64(),
        "context_logs": pa.float64(),
        "rare_tokens": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Network size and training hyperparameters.

    Each training document is read once, in one of the ``phases``. In each phase, every task trains a copy of the
    network on its partition, in batches of ``window`` steps by up to ``lanes`` lanes. The copies are then averaged.
    """

    hidden: int = 16
    own_symbols: int = 768
    classes: int = 24
    phases: int = 3
    window: int = 16
    lanes: int = 512
    rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class SymbolTable:
    """Mapping from tokens to the network's symbol IDs.

    ``own`` holds the tokens with a dedicated symbol. ``numbers`` holds their IDs, followed by those of the groups.
    """

    own: pd.Index
    numbers: np.ndarray

    def of(self, ranks: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the symbol IDs for tokens with the given frequency ranks and groups. Rank -1 means infrequent."""
        return self.numbers[
            np.where(
                (ranks >= 0) & (ranks < len(self.own)), ranks, len(self.own) + groups
            )
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A model fitted by :func:`fit_language_model`. ``masses`` holds the smoothed count of each symbol."""

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    common: pd.Series
    symbols: SymbolTable
    masses: np.ndarray
    network: Network
    parameters: np.ndarray


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    max_common_tokens: int = 400_000,
) -> LanguageModel:
    """Count tokens and train the network on all of ``docs``. A null ``text`` is treated as empty.

    Counts for up to ``max_common_tokens`` of the most frequent tokens are cached in memory for lookups within tasks.
    This does not affect scores.
    """
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    partial_counts = texts.select("text").mapInArrow(
        _count_tokens, "token long, group short, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token", "group").agg(F.sum("count").alias("count"))
    )
    group_totals = (
        counts.groupBy("group")
        .agg(F.sum("count").alias("tokens"), F.count("*").alias("distinct"))
        .collect()
    )
    top_tokens = _most_frequent_tokens(counts, config.own_symbols, max_common_tokens)
    common_counts = pd.Series(
        top_tokens["count"].to_numpy(), top_tokens["token"].to_numpy()
    )

    dedicated_tokens = top_tokens[: config.own_symbols]
    dedicated_masses = dedicated_tokens["count"].to_numpy() + _PSEUDOCOUNT
    group_masses = _PSEUDOCOUNT - np.bincount(
        dedicated_tokens["group"].to_numpy(), dedicated_masses, _TOKEN_GROUPS
    )
    for row in group_totals:
        group_masses[row.group] += row.tokens + _PSEUDOCOUNT * row.distinct
    masses = np.concatenate([dedicated_masses, group_masses])
    frequency_order = np.argsort(-masses, kind="stable")
    masses = masses[frequency_order]
    symbols = SymbolTable(
        pd.Index(dedicated_tokens["token"].to_numpy()),
        np.argsort(frequency_order).astype(np.int32),
    )

    # Balance the output classes by square-root frequency, so that frequent symbols fall into small classes.
    sqrt_masses = np.sqrt(masses)
    network = Network(
        config.hidden,
        find_run_offsets(
            (np.cumsum(sqrt_masses) - sqrt_masses) * config.classes // sqrt_masses.sum()
        ),
    )
    parameters = network.initial(masses / masses.sum(), config.seed)
    for phase in range(config.phases):
        phase_texts = texts.where(F.pmod(F.xxhash64("doc_id"), config.phases) == phase)
        parameters = _train_phase(
            phase_texts, symbols, network, parameters, config, config.rate / (1 + phase)
        )
    totals = sum(row.tokens for row in group_totals), sum(
        row.distinct for row in group_totals
    )
    return LanguageModel(
        counts.drop("group"),
        *totals,
        common_counts,
        symbols,
        masses,
        network,
        parameters,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row of ``docs``.

    ``score`` is the model's log10 probability of the full text, with the hidden state carried across all its tokens.
    ``base_score`` uses only the smoothed unigram counts, so the difference measures the contribution of context. A null
    or empty text is a single end token. Duplicate rows and rows with a null ID are each scored; other columns are
    ignored.

    Common tokens are looked up in memory within each task. Only rare tokens are joined to the counts table, which keeps
    the join small and free of hot keys.
    """
    common_counts = model.common
    symbols = model.symbols
    masses = model.masses
    network = model.network
    parameters = model.parameters

    def score_batch(texts: pa.Array) -> pa.Array:
        chunk_scores, encoded = zip(
            *(
                _look_up_tokens(texts[rows], common_counts, symbols, masses)
                for rows in chunk_slices(texts)
            )
        )
        fields = dict(
            zip(_PARTIAL_SCORE_TYPE.names, pa.concat_arrays(chunk_scores).flatten())
        )
        log_probs = network.log_probabilities(
            parameters,
            np.concatenate(encoded),
            lengths_to_offsets(fields["n_tokens"].to_numpy()),
        )
        return to_struct_array(
            **fields
            | {
                "context_logs": fields["context_logs"].to_numpy()
                + log_probs / math.log(10)
            }
        )

    score_struct = apply_text_udf(
        score_batch, _PARTIAL_SCORE_TYPE, _NETWORK_CHUNK_BYTES
    ).alias("found")
    partial_scores = materialize(
        docs.select("doc_id", score_struct).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "found.*"
        )
    )
    # All rare tokens are scored at the pseudocount below, so known ones only need a correction for their actual count.
    rare_scores = (
        partial_scores.select("row", F.explode("rare_tokens").alias("token"))
        .join(model.counts, "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("count") / _PSEUDOCOUNT)).alias("rare_logs"),
        )
    )
    n_rare = F.size("rare_tokens")
    log_count_sum = (
        F.col("common_logs")
        + F.col("rare_logs")
        + F.col("n_rare") * math.log10(_PSEUDOCOUNT)
    )
    total_mass = model.train_tokens + _PSEUDOCOUNT * (model.distinct_tokens + 1)
    return (
        partial_scores.select(
            "row",
            "doc_id",
            "n_tokens",
            "common_logs",
            "context_logs",
            n_rare.alias("n_rare"),
        )
        .join(rare_scores, "row", "left")
        .fillna(0, ["rare_known", "rare_logs"])
        .select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("n_rare") + F.col("rare_known")).alias(
                "n_known"
            ),
            (log_count_sum - F.col("n_tokens") * math.log10(total_mass)).alias(
                "base_score"
            ),
            (log_count_sum + F.col("context_logs")).alias("score"),
        )
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the token hashes, the token groups, and each text's token offsets."""
    words = tokenize_whitespace(texts)
    second_bytes = words.data[np.minimum(words.starts + 1, words.ends - 1)]
    groups = (words.data[words.starts] * np.uint8(31) + second_bytes).astype(np.int16)
    text_ends = words.bounds[1:]
    tokens = np.insert(words.hashes().view(np.int64), text_ends, _END_SYMBOL)
    return (
        tokens,
        np.insert(groups, text_ends, 0),
        words.bounds + np.arange(len(words.bounds)),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, 8 * CHUNK_BYTES):
        tokenized = [
            _tokenize(chunk["text"][rows])[:2] for rows in chunk_slices(chunk["text"])
        ]
        tokens, groups = (np.concatenate(arrays) for arrays in zip(*tokenized))
        codes, unique_tokens = pd.factorize(tokens)
        group_by_code = np.empty(len(unique_tokens), np.int16)
        group_by_code[codes] = groups
        yield pa.record_batch(
            {
                "token": unique_tokens,
                "group": group_by_code,
                "count": np.bincount(codes),
            }
        )


def _most_frequent_tokens(
    counts: DataFrame, min_tokens: int, max_tokens: int
) -> pa.Table:
    """Return the top tokens by descending count, using a histogram cutoff to avoid sorting the full vocabulary."""
    log2_bucket = F.floor(F.log2("count"))
    num_selected = 0
    min_bucket = None
    for bucket, num_tokens in sorted(
        counts.groupBy(log2_bucket).count().collect(), reverse=True
    ):
        if num_selected + num_tokens > max_tokens:
            break
        num_selected = num_selected + num_tokens
        min_bucket = bucket
    if num_selected < min_tokens:
        return counts.orderBy(F.desc("count"), "token").limit(min_tokens).toArrow()
    return (
        counts.where(log2_bucket >= min_bucket)
        .toArrow()
        .sort_by([("count", "descending"), ("token", "ascending")])
    )


def _look_up_tokens(
    texts: pa.Array, common_counts: pd.Series, symbols: SymbolTable, masses: np.ndarray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the texts' ``_PARTIAL_SCORE_TYPE`` structs, excluding the network's contribution, and their symbol IDs.

    A token's probability is ``P(symbol) * smoothed_count / symbol_mass``.
    """
    tokens, groups, offsets = _tokenize(texts)
    ranks = common_counts.index.get_indexer(tokens)
    encoded = symbols.of(ranks, groups)
    rare_indices = np.flatnonzero(ranks < 0)
    partial_scores = to_struct_array(
        n_tokens=np.diff(offsets),
        common_logs=sum_segments(
            np.log10(np.append(common_counts.to_numpy() + _PSEUDOCOUNT, 1)[ranks]),
            offsets,
        ),
        context_logs=-sum_segments(np.log10(masses)[encoded], offsets),
        rare_tokens=to_list_array(
            np.searchsorted(rare_indices, offsets), tokens[rare_indices]
        ),
    )
    return partial_scores, encoded


def _train_phase(
    texts: DataFrame,
    symbols: SymbolTable,
    network: Network,
    parameters: np.ndarray,
    config: TrainingConfig,
    learning_rate: float,
) -> np.ndarray:
    """Train on each partition starting from ``parameters``, and average the results weighted by token count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            network, parameters, learning_rate, config.window, config.lanes
        )
        num_tokens = 0
        for chunk in iter_chunks(batches, _NETWORK_CHUNK_BYTES):
            encoded, lengths = [], []
            for tokens, groups, offsets in (
                _tokenize(chunk["text"][rows]) for rows in chunk_slices(chunk["text"])
            ):
                encoded.append(symbols.of(symbols.own.get_indexer(tokens), groups))
                lengths.append(np.diff(offsets))
            trainer.learn(
                np.concatenate(encoded), lengths_to_offsets(np.concatenate(lengths))
            )
            num_tokens += sum(map(len, encoded))
        if num_tokens:
            yield pa.record_batch(
                {
                    "read": [num_tokens],
                    "values": to_list_array([0, len(parameters)], trainer.parameters),
                }
            )

    means = (
        texts.select("text")
        .mapInArrow(train_partition, "read long, values array<float>")
        .select("read", F.posexplode("values").alias("number", "value"))
        .groupBy("number")
        .agg(
            (
                F.sum(F.col("read") * F.col("value").cast("double")) / F.sum("read")
            ).alias("value")
        )
        .toArrow()
    )
    return (
        means.sort_by("number")["value"].to_numpy().astype(parameters.dtype)
        if len(means)
        else parameters
    )
