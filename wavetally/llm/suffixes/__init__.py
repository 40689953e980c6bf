"""Remove passages that repeat across documents, by ranking suffixes with distributed prefix doubling."""

from wavetally.llm.suffixes.dedup import kept_bytes, mark_repeats, remove_repeats

__all__ = ["kept_bytes", "mark_repeats", "remove_repeats"]
