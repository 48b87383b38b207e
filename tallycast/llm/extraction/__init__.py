"""Main text extraction for web pages."""

from tallycast.llm.extraction.extractor import extract_main_text, fit_extractor
from tallycast.llm.extraction.starter_pages import starter_pages

__all__ = ["extract_main_text", "fit_extractor", "starter_pages"]
