"""Digests of formatted conversations, to verify that no turn was lost, injected or mis-masked."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barloom.llm.batches import map_records
from barloom.llm.chat_template import BracketTemplate

_DIGEST_SCHEMA = """
    n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    rewrites_history boolean
"""


def digest_conversations(formatted: DataFrame, template: BracketTemplate) -> DataFrame:
    """Hash each conversation's turns and loss-masked text, using only the formatted output.

    Single-row conversations are hashed before the shuffle. A digest can't be computed in parallel,
    so the pieces of a longer conversation are streamed through one task, one at a time. Empty input
    produces empty output.
    """
    pieces = formatted.drop("spans")

    def digest_whole_conversations(records: Iterable[dict]) -> Iterator[tuple]:
        for piece in records:
            if piece["is_whole"]:
                yield *(
                    piece | {"text": "", "loss_mask": []}
                ).values(), _compute_digests([piece], template)
            else:
                yield *piece.values(), None

    def finalize_digests(records: Iterable[dict]) -> Iterator[tuple]:
        for conv_id, conv_pieces in groupby(records, itemgetter("conv_id")):
            first = next(conv_pieces)
            if first["is_whole"]:
                yield conv_id, *first["digests"].values()
            else:
                yield conv_id, *_compute_digests(chain([first], conv_pieces), template)

    sorted_pieces = (
        map_records(
            pieces,
            digest_whole_conversations,
            f"{pieces.schema.toDDL()}, digests struct<{_DIGEST_SCHEMA}>",
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", F.asc_nulls_last("section"), "piece")
    )
    return map_records(
        sorted_pieces, finalize_digests, f"conv_id long, {_DIGEST_SCHEMA}"
    )


def _compute_digests(pieces: Iterable[dict], template: BracketTemplate) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    rewrites_history = False
    for piece in pieces:
        for role, text in template.parse(piece["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in piece["loss_mask"]:
            text = template.unescape(piece["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
        formatted_chars += len(piece["text"])
        rewrites_history |= piece["rewrites_history"]
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
        rewrites_history,
    )
