"""Configuration for a model build."""

from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class ModelSettings:
    """The inclusive range of analysis years and the minimum coverage required to publish a municipal price.

    By default, deduplication can keep an invalid price over a valid one for the same outlet, product and day,
    so neither reaches the fact tables. Set ``prefer_valid_prices`` to rank valid prices first.
    """

    first_year: int = 2022
    last_year: int = 2024
    min_outlets: int = 3
    min_weeks: int = 4
    prefer_valid_prices: bool = False

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError(
                f"The year range is reversed: {self.first_year} to {self.last_year}"
            )

    def covers(self, year: Column) -> Column:
        """Return whether ``year`` is within the analysis range, or null if it is null."""
        return year.between(self.first_year, self.last_year)


DEFAULT_SETTINGS = ModelSettings()
