"""Find benchmark passages in documents, including reformatted or lightly edited copies.

The benchmark is split into overlapping passages. If the passage count is small enough, they are
broadcast and :mod:`clickprep.llm.qgram_search` scans the documents in one pass, with no text
shuffle and no hot document or passage keys. A larger benchmark stays distributed: its q-grams are
joined with those of the documents and counted in the same bands, which finds the same leaks.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from clickprep.llm import corpus
from clickprep.llm.arrays import Batches, rebatch_by_size
from clickprep.llm.qgram_search import (
    PassageIndex,
    max_edit_distance,
    normalize,
    min_shared_qgrams,
)
from clickprep.session import ScratchTables, materialize, materialize_measured

logger = logging.getLogger(__name__)

_MATCH_SCHEMA = (
    f"{corpus.DOC_KEY_SCHEMA}, doc_id long, item_id long, item_start long, edits long"
)
_PASSAGE_SCHEMA = "item_id long, item_start long, passage string, q long"
# Characters per document chunk in the q-gram join, excluding the overlap.
_TEXT_CHUNK_CHARS = 400


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for detecting benchmark leaks.

    Texts are lowercased and each run of non-alphanumeric characters is collapsed to one space
    before comparison. Items longer than ``passage_chars`` are split into passages of that length
    with 50% overlap. A passage has leaked if a document contains it with at most ``edit_rate``
    edits per character. Short items are searched with q-grams shorter than ``q``.

    Items under ``min_bytes`` of UTF-8, such as "yes", would match by chance and are skipped;
    :func:`find_skipped_items` reports them. ``broadcast_passages`` is the maximum number of
    passages to broadcast.
    """

    passage_chars: int = 100
    min_bytes: int = 16
    edit_rate: float = 0.1
    q: int = 8
    broadcast_passages: int = 200_000

    def __post_init__(self):
        if min_shared_qgrams(np.int64(self.passage_chars), self.q, self.edit_rate) < 1:
            raise ValueError("a match might share no q-gram; lower q or the edit rate")

    def q_for(self, length: int) -> int:
        """Return ``q``, halved until a passage of this length shares a q-gram with every match."""
        q = self.q
        while min_shared_qgrams(np.int64(length), q, self.edit_rate) < 1:
            q //= 2
        return q


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked benchmark item.

    Each row has :data:`corpus.DOC_KEY_COLUMNS`, ``doc_id``, ``item_id``, the number of matched
    passages (``n_passages``) and their minimum edit distance (``edits``). The edit distance
    threshold is inclusive. ``benchmark`` must have ``item_id`` and ``text``. Null and empty texts
    on either side never match, matches never span documents, and duplicate rows on either side are
    reported once.
    """
    texts = corpus.select_keyed_texts(docs)
    passages, metrics = materialize_measured(
        _build_passages(benchmark, rules),
        searched=count("q"),
        too_short=count_if(isnull("q")),
    )
    if metrics["too_short"]:
        logger.warning(
            "%d benchmark items are too short to be searched", metrics["too_short"]
        )
    passages = passages.dropna(subset="q")
    if metrics["searched"] <= rules.broadcast_passages:
        passages_broadcast = docs.sparkSession.sparkContext.broadcast(
            {"passages": passages.toArrow()}
        )
        matches = texts.mapInArrow(
            partial(_search_batches, passages_broadcast, rules), _MATCH_SCHEMA
        )
    else:
        matches = _find_matches_by_join(texts, passages, rules)
    return matches.groupBy(*corpus.DOC_KEY_COLUMNS, "doc_id", "item_id").agg(
        size(collect_set("item_start")).cast("long").alias("n_passages"),
        F.min("edits").alias("edits"),
    )


def find_skipped_items(
    benchmark: DataFrame, rules: DecontaminationConfig = DecontaminationConfig()
) -> DataFrame:
    """Return the ``item_id`` and normalized ``text`` of items too short to match reliably."""
    too_short = _build_passages(benchmark, rules).filter(isnull("q"))
    return too_short.select("item_id", col("passage").alias("text"))


def flag_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and ``leaks`` for each row of ``docs``."""
    leak_struct = struct("item_id", "n_passages", "edits")
    leaks = (
        find_leaks(docs, benchmark, rules)
        .groupBy(corpus.DOC_KEY_COLUMNS)
        .agg(
            count("*").alias("n_items"),
            sort_array(collect_list(leak_struct)).alias("leaks"),
        )
    )
    return (
        docs.select(*corpus.key_columns(), corpus.doc_id())
        .join(leaks, corpus.DOC_KEY_COLUMNS, "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rules: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop documents that contain a benchmark leak, preserving all columns."""
    return corpus.filter_by_keys(docs, find_leaks(docs, benchmark, rules), listed=False)


def _build_passages(benchmark: DataFrame, rules: DecontaminationConfig) -> DataFrame:
    """Split items into passages, each with its q-gram size ``q`` (null if the item is too short)."""
    items = benchmark.select(col("item_id").cast("long"), corpus.text()).distinct()
    return items.mapInArrow(partial(_split_item_batches, rules), _PASSAGE_SCHEMA)


def _split_item_batches(rules: DecontaminationConfig, batches: Batches) -> Batches:
    length = rules.passage_chars
    for batch in rebatch_by_size(batches):
        passages = [
            (row_index, start, text[start : start + length], q)
            for row_index, text in enumerate(map(normalize, batch["text"].to_pylist()))
            for is_searchable in [len(text.encode()) >= max(rules.min_bytes, 1)]
            for q in [rules.q_for(min(len(text), length)) if is_searchable else None]
            for last_start in [max(len(text) - length, 0)]
            for start in [*range(0, last_start, (length + 1) // 2), last_start]
        ]
        row_indices, starts, texts, q_values = map(list, zip(*passages))
        passage_columns = {
            "item_start": starts,
            "passage": texts,
            "q": pa.array(q_values, pa.int64()),
        }
        yield pa.record_batch(
            {"item_id": batch["item_id"].take(row_indices), **passage_columns}
        )


class _PassageSearcher:
    """Searches texts for passages, using one index per distinct ``q``."""

    def __init__(self, passages: pa.Table, edit_rate: float):
        q_values = passages["q"].to_numpy()
        self._indexes = [
            (batch, PassageIndex(batch["passage"].to_pylist(), int(q), edit_rate))
            for q in np.unique(q_values)
            for batch in passages.filter(q_values == q).combine_chunks().to_batches()
        ]

    def matches(self, texts: pa.RecordBatch) -> Batches:
        for passages, index in self._indexes:
            text_indices, passage_indices, edits = index.search(
                texts["text"].to_pylist()
            )
            yield pa.record_batch(
                {
                    **{
                        name: texts[name].take(text_indices)
                        for name in (*corpus.DOC_KEY_COLUMNS, "doc_id")
                    },
                    **{
                        name: passages[name].take(passage_indices)
                        for name in ("item_id", "item_start")
                    },
                    "edits": edits,
                }
            )


def _search_batches(
    shared: Broadcast, rules: DecontaminationConfig, batches: Batches
) -> Batches:
    # Workers reuse the broadcast value across tasks, so each builds its indexes only once.
    worker_cache = shared.value
    if "searcher" not in worker_cache:
        worker_cache["searcher"] = _PassageSearcher(
            worker_cache["passages"], rules.edit_rate
        )
    for batch in rebatch_by_size(batches, 1 << 19):
        yield from worker_cache["searcher"].matches(batch)


def _find_matches_by_join(
    texts: DataFrame, passages: DataFrame, rules: DecontaminationConfig
) -> DataFrame:
    """Join on q-grams, count hits per diagonal band, and verify pairs that meet the threshold."""
    lengths = np.arange(rules.passage_chars + 1)
    max_edits = max_edit_distance(lengths, rules.edit_rate).tolist()
    passage_length = F.length("passage")
    q = col("q")
    with ScratchTables(texts.sparkSession, "leaks") as scratch:
        overlap = rules.passage_chars + max_edits[-1]
        chunks = scratch.write(
            texts.mapInArrow(
                partial(_split_text_batches, overlap), texts.schema.toNullable()
            )
        ).withColumn("stretch", xxhash64("text"))
        passages = passages.withColumn("sought", xxhash64("passage"))

        exploded_q = explode(
            lit([row.q for row in passages.select("q").distinct().collect()])
        )
        distinct_chunks = (
            chunks.select("stretch", "text").distinct().withColumn("q", exploded_q)
        )
        min_shared = passage_length + 1 - q * (lit(max_edits)[passage_length] + 1)
        distinct_passages = passages.select(
            "sought", "passage", "q", min_shared.alias("needed")
        ).distinct()
        band = floor((col("in_text") - col("in_passage")) / (max_edits[-1] + 1))
        candidates = (
            distinct_chunks.select(
                "stretch", _explode_qgrams("text").alias("in_text", "qgram")
            )
            .join(
                distinct_passages.select(
                    "sought",
                    "needed",
                    _explode_qgrams("passage").alias("in_passage", "qgram"),
                ),
                "qgram",
            )
            .select(
                "stretch",
                "sought",
                "needed",
                explode(array(band - 1, band)).alias("band"),
            )
            .groupBy("stretch", "sought", "needed", "band")
            .count()
            .filter(col("count") >= col("needed"))
        )
        pairs = scratch.write(candidates.select("stretch", "sought").distinct())
        pairs = pairs.join(passages, "sought").join(chunks, "stretch")
        return materialize(
            pairs.mapInArrow(partial(_verify_batches, rules), _MATCH_SCHEMA)
        )


def _explode_qgrams(text_col: str) -> Column:
    """Explode a text column into one row per position, with the hash of the q-gram there."""
    q = col("q").cast("int")
    positions = sequence(lit(1), F.length(text_col))
    return posexplode(
        transform(positions, lambda pos: xxhash64(q, substring(text_col, pos, q)))
    )


def _split_text_batches(overlap: int, batches: Batches) -> Batches:
    """Split normalized texts into chunks that overlap enough for any match to fit within one."""
    for batch in rebatch_by_size(batches):
        chunks = [
            (row_index, text[start : start + _TEXT_CHUNK_CHARS + overlap])
            for row_index, text in enumerate(batch["text"].to_pylist())
            for text in [normalize(text, strip=False)]
            for start in range(0, len(text), _TEXT_CHUNK_CHARS)
        ]
        if chunks:
            row_indices, texts = map(list, zip(*chunks))
            yield batch.drop_columns("text").take(row_indices).append_column(
                "text", pa.array(texts)
            )


def _verify_batches(rules: DecontaminationConfig, batches: Batches) -> Batches:
    def select_distinct(pairs: pa.RecordBatch, columns: list[str]) -> pa.Table:
        return pa.table(pairs).group_by(columns).aggregate([]).combine_chunks()

    for pairs in rebatch_by_size(batches, 1 << 16):
        passages = select_distinct(pairs, ["item_id", "item_start", "passage", "q"])
        (texts,) = select_distinct(
            pairs, [*corpus.DOC_KEY_COLUMNS, "doc_id", "text"]
        ).to_batches()
        yield from _PassageSearcher(passages, rules.edit_rate).matches(texts)
