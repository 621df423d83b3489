"""Generate synthetic strings from templates, so models can learn formats without real values."""

from __future__ import annotations

import re
import string
from random import Random

_ALPHABETS = {
    "digit": string.digits,
    "hex": string.digits + "abcdef",
    "lower": string.ascii_lowercase,
    "upper": string.ascii_uppercase,
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
    "base64url": string.ascii_letters + string.digits + "-_",
}


def sample_from_template(template: str, rng: Random) -> str:
    """Generate a random string: `<a|b>` picks one option, `{hex:4-8}` gives 4 to 8 hex digits."""

    def sample_characters(match: re.Match) -> str:
        count = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=count))

    variant = re.sub(
        r"<([^>]*)>", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(r"\{(\w+):(\d+)(?:-(\d+))?\}", sample_characters, variant)
