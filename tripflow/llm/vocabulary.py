"""Piece vocabularies of public tokenizers, read from a model file."""

from __future__ import annotations

import os
from dataclasses import dataclass

import sentencepiece

# Stands for a space inside pieces.
SPACE = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Ordinary pieces with their scores and identifiers, and the
    identifiers of the 256 pieces that spell single bytes."""

    pieces: list[str]
    scores: list[float]
    ids: list[int]
    byte_ids: list[int]


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a ``.model`` file; by default ``piece_bpe_32k.model`` in the
    folder that ``TOKENIZER_DIR`` names. Only the Spark driver reads it."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    return Vocabulary(
        [model.id_to_piece(i) for i in plain], [model.get_score(i) for i in plain], plain,
        [i for i in range(size) if model.is_byte(i)],
    )
