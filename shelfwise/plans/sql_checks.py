"""DuckDB SQL that states what a job returns, one file per job in `sql/`.

Each file is named after the job it checks and reads the input tables as
views under their file names (product_catalog, retailer_accounts, ...).
`{{name}}` stands for the statement in `name.sql` or `parts/name.sql`, so that
statements over cells don't repeat how cells are made.
Tests run the SQL and the job over the same tables and compare the results.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def load_sql_checks() -> dict[str, str]:
    def read(folder: str) -> dict[str, str]:
        texts = {}
        for name in sorted(os.listdir(folder)):
            if name.endswith(".sql"):
                with open(os.path.join(folder, name), encoding="utf-8") as f:
                    texts[name[:-4]] = f.read()
        return texts

    jobs = read(SQL_DIR)
    texts = jobs | read(os.path.join(SQL_DIR, "parts"))

    def whole(text: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda m: f"(\n{whole(texts[m[1]])}\n)", text)

    return {name: whole(text) for name, text in jobs.items()}
