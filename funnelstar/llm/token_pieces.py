"""Token ids of texts, cut into pieces that fit a training sequence."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelstar.llm.text_map import map_texts

# How words are told apart before byte pairs are merged, in the byte-level vocabularies this reads.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """An encoder with the ids of a byte-level ``tokenizer.json``.

    With ``allowed_special="all"`` it gives the same ids as the tokenizers library, which is slower: an
    added token such as an end mark has its own id wherever a text holds it.
    """
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes shown as themselves
    shown = {chr(b): b for b in plain}
    shown.update({chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))})
    special = {token["content"]: token["id"] for token in tokenizer["added_tokens"]}
    ranks = {
        bytes(shown[c] for c in token): number
        for token, number in tokenizer["model"]["vocab"].items() if token not in special
    }
    return tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length and ids (unsigned 32-bit, little-endian).

    A document is the ids of its text, none for a null one, and ``end_id``. Only longer ones than
    ``capacity`` are cut, so that all pieces but the first are full. ``tokenizer`` is the path of a
    tokenizer file that every executor can open.
    """

    def cut(texts: pa.Array) -> list[pa.Array]:
        encode = encoder(tokenizer).encode
        out = []
        for text in texts.to_pylist():
            ids = np.array([*encode(text or "", allowed_special="all"), end_id], "<u4")
            head = (len(ids) - 1) % capacity + 1
            edges = [0, *range(head, len(ids) + 1, capacity)]
            out.append([
                {"piece": i, "start": low, "length": high - low, "ids": ids[low:high].tobytes()}
                for i, (low, high) in enumerate(zip(edges, edges[1:]))
            ])
        kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        return [pa.array(out, pa.list_(kind))]

    kind = "array<struct<piece int, start long, length long, ids binary>>"
    pieces = map_texts(docs, f"pieces {kind}", cut, ["doc_id"])
    return pieces.select("doc_id", F.inline("pieces"))
