"""Report and column names, parameterized by the noun used for catalog entries."""

from dataclasses import dataclass

DEFAULT_NOUN = "films"


@dataclass(frozen=True)
class ReportNames:
    """Names of the five reports, also used as their output folder names."""

    noun: str = DEFAULT_NOUN

    averages = "avg_ratings"
    top_five = "top_five_rated"

    @property
    def title_count(self) -> str:
        return f"count_of_distinct_{self.noun}"

    @property
    def releases(self) -> str:
        return f"{self.noun}_per_year"

    @property
    def genres(self) -> str:
        return f"count_of_{self.noun}_per_genre"

    @property
    def released_column(self) -> str:
        return f"{self.noun}_released"
