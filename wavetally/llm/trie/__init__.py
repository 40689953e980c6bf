"""Build a prefix trie of conversation turns and estimate the savings from prefix sharing."""

from wavetally.llm.trie.merge import PrefixTrie, build_prefix_trie

__all__ = ["PrefixTrie", "build_prefix_trie"]
