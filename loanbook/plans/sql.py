"""Reference SQL shipped beside the jobs, for checking them in another engine."""

from __future__ import annotations

from importlib import resources

PACKAGES = (
    "loanbook.plans.ledger",
    "loanbook.plans.steps",
    "loanbook.plans.reports",
    "loanbook.plans.quality",
    "loanbook.plans.accounts",
    "loanbook.plans.storage",
    "loanbook.streaming",
)


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from whichever job package holds it."""
    for package in PACKAGES:
        candidate = resources.files(package).joinpath(f"{name}.sql")
        if candidate.is_file():
            return candidate.read_text()
    raise KeyError(f"no reference SQL named {name}")


def available() -> list[str]:
    names = []
    for package in PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                names.append(entry.name[:-4])
    return sorted(names)
