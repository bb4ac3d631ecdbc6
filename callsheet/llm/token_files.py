"""Read and write training token ids as ORC shards sorted by ascending document id.

``shards/`` has one row per document. ORC run-length encodes the integers and stores a row index
with min/max statistics and a Bloom filter on ``doc_id`` per row group. Spark can therefore read a
shard's stripes in parallel, and skip stripes and row groups when filtering for specific documents.
``manifest/`` has one row per shard with its offset in the global token stream, and is written last.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, spark_partition_id
from tokenizers import Tokenizer

from callsheet.files import Location, StoragePath
from callsheet.functions.frames import broadcast_if_small, extend, project, summarize
from callsheet.llm.arrays import to_list_array, list_offsets, lengths_to_offsets
from callsheet.llm.frames import CLEAN_TEXT_EXPR, freeing_shuffles, map_batches
from callsheet.llm.tokenizing import CachingWordEncoder, broadcast_tokenizer
from callsheet.session import shuffle_width

_SHARD_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, token_ids array<int>"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings. Defaults to one shard per shuffle partition of the session."""

    shards: int | None = None
    stripe_bytes: int = 8 << 20
    rows_per_index_entry: int = 1000
    bloom_false_positives: float = 0.01

    @property
    def options(self) -> dict[str, object]:
        """Options for Spark's ORC writer. Format 0.12 enables the newer run-length encodings."""
        return {
            "compression": "zstd",
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": self.stripe_bytes,
            "orc.rows.between.memory.checks": self.rows_per_index_entry,
            "orc.create.index": "true",
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_files(
    documents: DataFrame,
    folder: Location,
    tokenizer_file: str | Path,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text with the tokenizers library, append ``end_id`` and write to a new folder.

    A null or empty text encodes to just ``end_id``. Every row is written: null ids sort first, and
    rows with the same id are ordered by text.
    """
    spark = documents.sparkSession
    root = StoragePath(spark, folder)
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_file)

    def encode_shard(batches):
        encoder = _encoder(tokenizer_broadcast.value)
        tokens_written = 0
        for batch in batches:
            encoded = encoder(batch["text"])
            offsets = list_offsets(encoded)
            token_ids = np.insert(encoded.flatten().to_numpy(), offsets[1:], end_id)
            offsets += np.arange(len(offsets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": to_list_array(token_ids, offsets),
                }
            )
            tokens_written += len(token_ids)

    n_shards = layout.shards or shuffle_width(spark)
    # Sort before encoding, because text is smaller to shuffle than its token ids.
    # Adding a short text prefix lets a duplicate id span shards without bloating the range bounds.
    sorted_df = (
        project(documents, doc_id="bigint(doc_id)", text=CLEAN_TEXT_EXPR)
        .repartitionByRange(n_shards, "doc_id", expr("left(text, 16)"))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    with freeing_shuffles(spark):
        shards = map_batches(sorted_df, encode_shard, _SHARD_SCHEMA)
        shards.write.options(**layout.options).orc(str(root / "shards"))

    shard_stats = summarize(
        _read_shards(root),
        "shard",
        first_doc_id="min(doc_id)",
        last_doc_id="max(doc_id)",
        n_documents="count(*)",
        n_tokens="sum(n_tokens)",
    )
    manifest = extend(
        shard_stats, tokens_before="sum(n_tokens) over (order by shard) - n_tokens"
    )
    manifest.write.orc(str(root / "manifest"))


def read_token_files(spark: SparkSession, folder: Location) -> DataFrame:
    """Read each document's ``doc_id``, token stream ``start``, ``n_tokens`` and ``token_ids``.

    Filters on ``doc_id`` are pushed down to the ORC indexes and Bloom filters.
    """
    root = StoragePath(spark, folder)
    manifest = spark.read.orc((root / "manifest").pattern).select(
        "shard", "tokens_before"
    )
    joined_df = _read_shards(root).join(broadcast_if_small(manifest), "shard")
    start_expr = "tokens_before + shard_start as start"
    return joined_df.selectExpr("doc_id", start_expr, "n_tokens", "token_ids")


def _read_shards(root: StoragePath) -> DataFrame:
    return root.spark.read.schema(_SHARD_SCHEMA).orc((root / "shards").pattern)


@lru_cache(maxsize=1)
def _encoder(content: str) -> CachingWordEncoder:
    tokenizer = Tokenizer.from_str(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_pieces(pieces: list[str]) -> pa.ListArray:
        token_ids = [
            tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces
        ]
        flat_ids = np.fromiter(chain.from_iterable(token_ids), np.int32)
        return to_list_array(flat_ids, lengths_to_offsets(list(map(len, token_ids))))

    return CachingWordEncoder(encode_pieces)
