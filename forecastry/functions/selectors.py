"""Column-name selectors: case-sensitive predicates on names.

A selector is built from ``equals``, ``starts_with``, ``ends_with`` and
``contains`` and combined with ``&`` and ``|``. Operators that act on "every
column whose name ends in dt" take a selector instead of a hard-coded list.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass


@dataclass(frozen=True)
class Selector:
    test: Callable[[str], bool]

    def __call__(self, name: str) -> bool:
        return self.test(name)

    def __and__(self, other: Selector) -> Selector:
        return Selector(lambda n: self(n) and other(n))

    def __or__(self, other: Selector) -> Selector:
        return Selector(lambda n: self(n) or other(n))

    def __invert__(self) -> Selector:
        return Selector(lambda n: not self(n))

    def pick(self, names: Iterable[str]) -> list[str]:
        """The matching names, in input order."""
        return [n for n in names if self(n)]


def equals(*names: str) -> Selector:
    wanted = set(names)
    return Selector(lambda n: n in wanted)


def starts_with(*prefixes: str) -> Selector:
    return Selector(lambda n: n.startswith(prefixes))


def ends_with(*suffixes: str) -> Selector:
    return Selector(lambda n: n.endswith(suffixes))


def contains(*parts: str) -> Selector:
    return Selector(lambda n: any(p in n for p in parts))


def as_selector(spec: Selector | str | Iterable[str]) -> Selector:
    """A selector from a selector, one exact name, or a list of exact names."""
    if isinstance(spec, Selector):
        return spec
    if isinstance(spec, str):
        return equals(spec)
    return equals(*spec)


# Epoch columns of the wide layout: names ending in dt, rise or set (sunrise, moonset, ...).
EPOCH_COLUMNS = ends_with("dt", "rise", "set")
# Rain columns of the wide layout.
RAIN_COLUMNS = contains("_rain")
