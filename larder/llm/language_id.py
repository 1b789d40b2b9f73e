"""Language identification: select the language whose byte-level model best compresses a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    explode,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from larder.llm.arrays import sizes_to_offsets
from larder.llm.budget import min_count_for_budget, floor_power_of_two
from larder.llm.context_counts import assign_block_ids
from larder.llm.context_tree import MAX_ORDER, ContextTree, byte_ngrams
from larder.llm.text import block_slices, iter_blocks
from larder.workspace import checkpoint_rows, create_small_dataframe

UNDETERMINED = "und"

_COUNT_BLOCK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class LanguageModels:
    """One context tree per language, in alphabetical order.

    Nodes of contexts that exceed the trees' size budget are stored in the ``rare`` DataFrame.
    """

    order: int
    trees: dict[str, ContextTree]
    rare: DataFrame | None = None

    def with_nodes(self, nodes: pa.Table) -> LanguageModels:
        """Return models extended with ``nodes`` (columns ``lang``, ``node`` and ``n``).

        Each added context must include all of its nodes.
        """
        trees = {}
        for language, tree in self.trees.items():
            lang_nodes = nodes.filter(pc.equal(nodes["lang"], language))
            trees[language] = ContextTree.of(
                np.append(tree.nodes, lang_nodes["node"]),
                np.append(tree.counts, lang_nodes["n"]),
            )
        return LanguageModels(self.order, trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each full text (rows) per language (columns)."""
        if self.rare is not None:
            raise ValueError(
                "Some contexts are in a table, which only identify_languages joins"
            )
        ngrams, sizes = byte_ngrams(texts, self.order)
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy().astype(np.intp)
        starts = sizes_to_offsets(sizes)[:-1]
        bits = np.zeros((len(texts), len(self.trees)))
        for column, tree in enumerate(self.trees.values()):
            bits_per_byte = tree.code_lengths(unique_ngrams, self.order).take(codes)
            bits[sizes > 0, column] = np.add.reduceat(bits_per_byte, starts[sizes > 0])
        return bits

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and posterior probability under a uniform prior."""
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        bits = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        best_language = pa.array(list(self.trees) or [UNDETERMINED]).take(
            bits.argmin(axis=1)
        )
        posterior = bool(self.trees) / np.exp2(
            bits.min(axis=1, keepdims=True) - bits
        ).sum(axis=1)
        language = pc.if_else(has_letter, best_language, UNDETERMINED)
        score = pc.if_else(has_letter, posterior, 0.0)
        return pa.StructArray.from_arrays([language, score], ["lang_pred", "score"])


def fit_language_models(
    documents: DataFrame, order: int = 3, max_nodes: int = 1_000_000
) -> LanguageModels:
    """Fit a byte n-gram model per ``lang`` on ``text``, with contexts of up to ``order`` bytes.

    ``max_nodes`` is split equally across languages and limits the model size sent to each task.
    The rarest contexts of a language over its budget stay in a DataFrame that is joined during
    scoring, so the limit does not affect scores.

    Rows with a null ``lang`` or without text are ignored. Duplicate rows are counted each time.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {MAX_ORDER}, but is {order}")
    labelled = documents.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    node_keys = [
        col("gram") % 256**n_bytes + 256**n_bytes for n_bytes in range(1, order + 2)
    ]
    nodes = checkpoint_rows(
        labelled.mapInArrow(
            partial(_count_ngrams, order), "lang STRING, gram BIGINT, n BIGINT"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
        .select("lang", explode(array(*node_keys)).alias("node"), "n")
        .groupBy("lang", "node")
        .agg(F.sum("n").alias("n"))
        .withColumn("context", shiftright("node", 8))
        .withColumn("total", F.sum("n").over(Window.partitionBy("lang", "context")))
    )
    histograms = defaultdict(list)
    for language, power, count in (
        nodes.groupBy("lang", floor_power_of_two("total")).count().collect()
    ):
        histograms[language].append((power, count))
    common_nodes, rare_nodes = _split_by_frequency(nodes, histograms, max_nodes)
    trees = {}
    for language in sorted(histograms):
        lang_nodes = common_nodes.filter(pc.field("lang") == language)
        trees[language] = ContextTree.of(
            lang_nodes["node"].to_numpy(), lang_nodes["n"].to_numpy()
        )
    n_nodes = sum(count for histogram in histograms.values() for _, count in histogram)
    return LanguageModels(
        order, trees, rare_nodes if len(common_nodes) < n_nodes else None
    )


def identify_languages(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to each row, based only on its full ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if ``models`` is empty.
    Ties are broken alphabetically. Rows are scored independently, so duplicates are preserved and
    ids may be null. Existing columns with the output names are overwritten.
    """
    if models.rare is not None:
        return _identify_by_join(documents, models)

    @arrow_udf("lang_pred STRING, score DOUBLE")
    def identify(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [models.identify(texts[block]) for block in block_slices(texts)]
        )

    prediction = identify(col("text").cast("string"))
    return documents.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def _identify_by_join(documents: DataFrame, models: LanguageModels) -> DataFrame:
    """Identify languages per block, joining in the block's rare contexts to extend the trees."""
    order = models.order
    base_models = LanguageModels(models.order, models.trees)

    def extract_contexts(block: pa.Table) -> pa.Table:
        prefixes = np.unique(
            byte_ngrams(block["text"].combine_chunks(), order)[0] >> 8
        ).astype(int)
        keys = np.concatenate(
            [np.unique(prefixes % 256**n) + 256**n for n in range(order + 1)]
        )
        return pa.table(
            {"block": pa.repeat(block["block"][0], len(keys)), "context": keys}
        )

    def identify(block: pa.Table, nodes: pa.Table) -> pa.Table:
        predictions = base_models.with_nodes(nodes).identify(
            block["text"].combine_chunks()
        )
        return pa.Table.from_struct_array(predictions).append_column(
            "row", block["row"]
        )

    inputs = documents.select(struct("*").alias("given"), col("text").cast("string"))
    indexed = checkpoint_rows(inputs.withColumn("row", monotonically_increasing_id()))
    blocks = assign_block_ids(indexed.select("row", "text")).groupBy("block")
    block_contexts = blocks.applyInArrow(
        extract_contexts, "block BIGINT, context BIGINT"
    )
    rare_nodes = (
        block_contexts.join(models.rare, "context").drop("context").groupBy("block")
    )
    schema = "lang_pred STRING, score DOUBLE, row BIGINT"
    scored = indexed.join(
        blocks.cogroup(rare_nodes).applyInArrow(identify, schema), "row"
    )
    for name in ("lang_pred", "score"):
        scored = scored.withColumn("given", col("given").withField(name, col(name)))
    return scored.select("given.*")


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _COUNT_BLOCK_BYTES):
        for language in block["lang"].unique():
            texts = block["text"].filter(pc.equal(block["lang"], language))
            ngrams, counts = np.unique(byte_ngrams(texts, order)[0], return_counts=True)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(ngrams)),
                    "gram": ngrams.astype(int),
                    "n": counts,
                }
            )


def _split_by_frequency(
    nodes: DataFrame, histograms: dict[str, list[tuple[int, int]]], max_nodes: int
) -> tuple[pa.Table, DataFrame]:
    """Split nodes into an Arrow table of common contexts and a DataFrame of rare contexts.

    A context's nodes stay together, so its total and escape counts are complete. A context is
    never more frequent than its lower-order parent, so the common contexts still form a tree.
    """
    thresholds = [
        (language, min_count_for_budget(histogram, max_nodes // len(histograms)))
        for language, histogram in histograms.items()
    ]
    thresholds_df = create_small_dataframe(
        nodes.sparkSession, thresholds, "lang STRING, least BIGINT"
    )
    joined = nodes.join(broadcast(thresholds_df), "lang")
    common_nodes = joined.filter("total >= least").select("lang", "node", "n")
    return common_nodes.toArrow(), joined.filter("total < least").select(
        "context", "lang", "node", "n"
    )
