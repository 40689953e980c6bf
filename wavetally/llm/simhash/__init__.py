"""Find near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from wavetally.llm.simhash.dedup import (
    drop_near_duplicates,
    fingerprint_of,
    group_near_duplicates,
)

__all__ = ["drop_near_duplicates", "fingerprint_of", "group_near_duplicates"]
