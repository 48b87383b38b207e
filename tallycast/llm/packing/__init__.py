"""Pack tokenized documents into fixed-length training sequences."""

from tallycast.llm.packing.pieces import cut_into_pieces
from tallycast.llm.packing.placement import assemble_sequences, pack_pieces

__all__ = ["assemble_sequences", "cut_into_pieces", "pack_pieces"]
