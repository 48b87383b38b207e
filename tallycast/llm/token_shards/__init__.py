"""Compressed token id shards that support lookups, counts and search without decompression."""

from tallycast.llm.token_shards.store import TokenStore

__all__ = ["TokenStore"]
