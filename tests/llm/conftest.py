"""Fixtures for the corpus tests."""

import pytest

from tallyhouse.llm.runtime import Workspace
from tests.llm.corpora import get_physical_plan


@pytest.fixture
def stored_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that an operator materializes."""
    plans, original_keep = [], Workspace.keep

    def spy(self, df):
        plans.append(get_physical_plan(df))
        return original_keep(self, df)

    monkeypatch.setattr(Workspace, "keep", spy)
    return plans
