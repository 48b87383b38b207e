"""Near-duplicate detection for embeddings by cosine similarity."""

from tallycast.llm.embeddings.dedup import link_embeddings

__all__ = ["link_embeddings"]
