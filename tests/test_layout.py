"""The package's parts may depend on each other in one direction only."""

import ast
from pathlib import Path

import vulnlake

ROOT = Path(vulnlake.__file__).parent


def imported(path: Path) -> set[str]:
    names = set()
    for node in ast.walk(ast.parse(path.read_text())):
        if isinstance(node, ast.Import):
            names |= {alias.name for alias in node.names}
        elif isinstance(node, ast.ImportFrom):
            names |= {f"{node.module}.{alias.name}" for alias in node.names}
    return names


def test_nothing_else_depends_on_the_training_data_operators():
    files = [path for path in ROOT.rglob("*.py") if path.relative_to(ROOT).parts[0] != "llm"]
    assert len(files) > 30
    assert not [(path, name) for path in files for name in imported(path) if name.startswith("vulnlake.llm")]
