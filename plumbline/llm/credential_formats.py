"""Labelled examples of common credential formats, for corpora where no credential is identified by a keyword.

The examples are randomly generated from templates, so none is a real credential. They are used only to train
the scanner's automata, which then generalise to similar keys from other issuers.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession

from plumbline.runtime import create_local_df

ALPHABETS = {
    "digits": string.digits,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "url_safe": string.ascii_letters + string.digits + "-_",
}
# Token formats published by each service. ``{alphabet:n}`` is a placeholder for n random characters.
TOKEN_TEMPLATES = {
    "aws_session": "ASIA{base32:16}",
    "github": "ghp_{base62:36}",
    "github_fine_grained": "github_pat_{base62:22}_{base62:59}",
    "gitlab": "glpat-{url_safe:20}",
    "google_api": "AIza{url_safe:35}",
    "slack_bot": "xoxb-{digits:12}-{digits:13}-{base62:24}",
    "stripe": "sk_live_{base62:24}",
}
EXAMPLES_PER_TEMPLATE = 200


def generate_example_token(template: str, rng: Random) -> str:
    """Generate a synthetic token from the template."""
    return re.sub(
        r"\{(\w+):(\d+)\}",
        lambda m: "".join(rng.choices(ALPHABETS[m[1]], k=int(m[2]))),
        template,
    )


def generate_example_credentials(
    spark: SparkSession,
    templates: Mapping[str, str] = TOKEN_TEMPLATES,
    per_template: int = EXAMPLES_PER_TEMPLATE,
) -> DataFrame:
    """Generate a deterministic DataFrame of synthetic credentials with columns ``kind`` and ``token``."""
    rng = Random(0)
    rows = [
        (kind, generate_example_token(template, rng))
        for kind, template in templates.items()
        for _ in range(per_template)
    ]
    return create_local_df(spark, rows, "kind string, token string")
