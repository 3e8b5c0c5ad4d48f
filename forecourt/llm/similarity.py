"""Similarity settings for near-duplicate detection."""

from dataclasses import dataclass
from fractions import Fraction


@dataclass(frozen=True)
class SimilaritySettings:
    """Two texts are similar if the Jaccard similarity of their ``width``-word shingles is at least ``threshold``."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.fraction <= 1:
            raise ValueError(
                "width must be positive, and threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as an integer ratio, so that rounding error cannot exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000)
