"""Reading byte-level vocabularies of public tokenizers."""

from __future__ import annotations

import base64
import os

# Name of the byte-level BPE rank file in the tokenizer folder.
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"


def rank_file(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], BYTE_BPE_RANKS)


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank of each piece: lines of a base64 piece, a blank and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
