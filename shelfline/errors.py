"""Error handling for jobs in strict mode."""

from pyspark.sql import DataFrame

MAX_ERROR_EXAMPLES = 3


class FaultyInputError(ValueError):
    """Raised in strict mode for input that would otherwise be skipped or quarantined."""


def fail_on_invalid_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise :class:`FaultyInputError` with example rows if ``invalid_df`` is not empty."""
    examples = [row.asDict() for row in invalid_df.take(MAX_ERROR_EXAMPLES)]
    if examples:
        raise FaultyInputError(
            f"{message}: {invalid_df.count()} in all, such as {examples}"
        )
