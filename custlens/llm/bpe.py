"""Byte-level BPE encoding and decoding, without a shuffle.

The vocabulary is loaded from a ``tokenizers`` JSON file. Results match that library's output with
truncation, padding and the insertion of special tokens disabled.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlens.llm.batches import lengths_to_offsets, to_text_bytes, make_text_udf
from custlens.llm.bpe_merging import MergeTable, merge_pieces
from custlens.llm.bpe_pieces import character_classes, pretokenize

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# Bytes that map to their own code point in a vocabulary file. The rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Each distinct piece is merged only once per chunk, but a chunk needs 40x its size in memory.
_CHUNK_BYTES = 2**19


@dataclass(frozen=True)
class BytePairEncoding:
    """A BPE vocabulary and UDFs that apply it. ``version`` includes the file's content hash."""

    version: str
    token_bytes: pa.Array
    byte_ids: np.ndarray
    merges: MergeTable
    added_ids: dict[str, int]
    classes: np.ndarray

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids.

        Null gives an empty array. Special tokens in the text are encoded as their own ids.
        """

        def bpe_encode(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts)

        # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each use of the ids.
        return make_text_udf(
            bpe_encode, "array<int>", _CHUNK_BYTES
        ).asNondeterministic()(text)

    def count(self, text: Column | str) -> Column:
        """Count the tokens that :meth:`encode` produces, without sending the ids to the JVM."""

        def bpe_count(texts: pa.Array) -> pa.Array:
            return self.encode_batch(texts).value_lengths()

        return make_text_udf(bpe_count, "int", _CHUNK_BYTES)(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """

        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self.decode_batch(id_lists)

        return F.arrow_udf(bpe_decode, "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text, returning a struct of ``token_ids`` and ``decoded``.

        Uses one Python worker per task, whereas separate encode and decode UDFs use two.
        """

        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            decoded = self.decode_batch(ids)
            return pa.StructArray.from_arrays([ids, decoded], ["token_ids", "decoded"])

        return_type = "struct<token_ids:array<int>,decoded:string>"
        return make_text_udf(bpe_round_trip, return_type, _CHUNK_BYTES)(text)

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode an Arrow array of texts. See :meth:`encode`."""
        pieces = pretokenize(texts, self.classes, self.added_ids)
        dict_encoded = pieces.values.dictionary_encode()
        data, offsets = to_text_bytes(dict_encoded.dictionary)
        ids = merge_pieces(self.byte_ids[data], offsets, self.merges)
        added_indices = pc.index_in(
            dict_encoded.dictionary, pa.array(list(self.added_ids), pa.large_binary())
        )
        if added_indices.null_count < len(added_indices):
            added_id_lists = pa.array(
                [[token_id] for token_id in self.added_ids.values()], ids.type
            )
            ids = pc.coalesce(added_id_lists.take(added_indices), ids)
        ids = ids.take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def decode_batch(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode an Arrow array of token id lists. See :meth:`decode`."""
        ids = id_lists.flatten()
        is_known = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self.token_bytes))
        )
        tokens = self.token_bytes.take(pc.if_else(is_known, ids, None)).fill_null(b"")
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            (text.as_py().decode(errors="replace") for text in texts), pa.string()
        )


def load_encoding(path: str | Path | None = None) -> BytePairEncoding:
    """Load a tokenizer file, by default ``DEFAULT_TOKENIZER_FILE`` in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Raises ``ValueError`` unless it is a plain byte-level BPE.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE))
    content = path.read_bytes()
    config = json.loads(content)
    if not _is_plain_byte_level_bpe(config):
        raise ValueError(f"{path.name} is not a plain byte-level BPE tokenizer.")

    nonprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(nonprintable_bytes)}
    vocab = config["model"]["vocab"]
    added_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.get, token))
        for token, token_id in vocab.items()
    }
    id_to_bytes |= {token_id: token.encode() for token, token_id in added_ids.items()}
    merge_pairs = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    return BytePairEncoding(
        version=f"{path.stem}@{hashlib.sha256(content).hexdigest()[:12]}",
        token_bytes=pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
        ),
        byte_ids=np.array(
            [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        ),
        merges=MergeTable.of(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in merge_pairs]
        ),
        added_ids=added_ids,
        classes=character_classes(),
    )


def encode_documents(docs: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Add or replace the ``token_ids`` and ``n_tokens`` columns.

    Null or empty text has no tokens. Duplicate rows are kept, and empty input gives empty output.
    """
    encoded_df = docs.withColumn("token_ids", encoding.encode("text"))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_documents(docs: DataFrame, encoding: BytePairEncoding) -> DataFrame:
    """Add or replace the ``decoded`` column. Null ``token_ids`` decode to an empty string."""
    return docs.withColumn("decoded", encoding.decode("token_ids"))


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            t["lstrip"] or t["rstrip"] or t["single_word"]
            for t in config["added_tokens"]
        )
    )
