"""Exact Jaccard similarity join on the word shingle sets of documents, with no false negatives."""

from wavetally.llm.jaccard.join import SimilarPairs, find_similar_pairs, group_similar
from wavetally.llm.jaccard.similarity import Similarity

__all__ = ["SimilarPairs", "Similarity", "find_similar_pairs", "group_similar"]
