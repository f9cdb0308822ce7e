"""Generate Hypothesis examples in batches, since one Spark job per example would be too slow."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st


def draw_examples(strategy: st.SearchStrategy, count: int) -> list:
    """Deterministically draw up to `count` examples from the strategy."""
    examples = []

    @settings(
        max_examples=count,
        derandomize=True,
        database=None,
        deadline=None,
        suppress_health_check=HealthCheck,
    )
    @given(strategy)
    def collect_example(example):
        examples.append(example)

    collect_example()
    return examples


def text_from_fragments(*fragments: str, max_size: int = 8) -> st.SearchStrategy[str]:
    """Return a strategy that concatenates up to `max_size` randomly sampled fragments."""
    return st.lists(st.sampled_from(fragments), max_size=max_size).map("".join)


def joined(*parts: st.SearchStrategy[str] | list[str]) -> st.SearchStrategy[str]:
    """Return a strategy that concatenates one value from each part, in order."""
    return st.tuples(
        *(st.sampled_from(part) if isinstance(part, list) else part for part in parts)
    ).map("".join)
