"""Plain SQL statements of what the jobs compute, for checking them on another engine.

Each ``<name>.sql`` file states one result over the landed tables, named as in
the landing folder (``price_feed``, ``wh_fact_prices``, ...). A file may start
with ``-- with: a, b`` to use other files as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def available() -> list[str]:
    return sorted(p.stem for p in HERE.glob("*.sql"))


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if first.startswith("-- with:"):
        return [n.strip() for n in first[len("-- with:"):].split(",") if n.strip()]
    return []


def statement(name: str) -> str:
    """The statement for ``name`` with the fragments it uses inlined as a WITH clause."""
    body = (HERE / f"{name}.sql").read_text()
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _uses((HERE / f"{n}.sql").read_text()):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    if not order:
        return body
    ctes = ",\n".join(f"{n} AS (\n{(HERE / f'{n}.sql').read_text().rstrip().rstrip(';')}\n)" for n in order)
    lines = body.splitlines()
    code = [ln for ln in lines if not ln.lstrip().startswith("--")]
    text = "\n".join(code).lstrip()
    if text[:4].upper() == "WITH":
        # The statement has its own WITH clause: continue it after the fragments.
        return f"WITH {ctes},\n{text[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
