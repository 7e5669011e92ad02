"""Reference data for the licence scanner: notice phrases, SPDX identifier normalisation and openness scores."""

from __future__ import annotations

import re

ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Maps each notice phrase, written as lowercase words, to its licence label.
NOTICE_LABELS = {
    "under the mit license": "mit",
    "under the mit licence": "mit",
    "the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license version 2": "apache-2",
    "apache license 2": "apache-2",
    "apache 2 0 license": "apache-2",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "gnu general public license": "gpl",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "free and unencumbered software": "unlicense",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "cc0 1 0": "cc0",
    "cc by 3 0": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "all rights reserved": ALL_RIGHTS_RESERVED,
    "alle rechte vorbehalten": ALL_RIGHTS_RESERVED,
    "tous droits réservés": ALL_RIGHTS_RESERVED,
    "todos los derechos reservados": ALL_RIGHTS_RESERVED,
}

# Scores run from 1 (no conditions) through attribution, weak and strong copyleft and restricted use to 0 (no grant).
# An unlisted label falls back to its longest listed prefix, e.g. gpl-3 uses the score for gpl.
OPENNESS_SCORES = {
    **dict.fromkeys(["public-domain", "cc0", "unlicense", "0bsd"], 1.0),
    **dict.fromkeys(["mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"], 0.9),
    **dict.fromkeys(["mpl", "epl", "lgpl", "cddl"], 0.7),
    **dict.fromkeys(["gpl", "gfdl", "cc-by-sa", "odbl"], 0.5),
    "agpl": 0.4,
    **dict.fromkeys(["cc-by-nc", "cc-by-nd"], 0.2),
    ALL_RIGHTS_RESERVED: 0.0,
}
UNKNOWN_OPENNESS = 0.1
# An exception waives some conditions of a copyleft licence, so the licence is scored as weak copyleft.
_COPYLEFT = OPENNESS_SCORES["agpl"]
_WEAK_COPYLEFT = OPENNESS_SCORES["lgpl"]


def spdx_to_label(identifier: str) -> str:
    """An SPDX identifier as a label: ``Apache-2.0`` is ``apache-2``, ``GPL-3.0-or-later`` is ``gpl-3``."""
    label = re.sub(r"\+$|-only$|-or-later$", "", identifier.lower())
    return re.sub(r"-[\d.]+$" if label.startswith("cc") else r"\.0$", "", label)


def get_openness(label: str) -> float:
    parts = label.split("-")
    prefixes = ("-".join(parts[:length]) for length in range(min(len(parts), 4), 0, -1))
    return next(
        (OPENNESS_SCORES[prefix] for prefix in prefixes if prefix in OPENNESS_SCORES),
        UNKNOWN_OPENNESS,
    )


def apply_license_exception(openness: float) -> float:
    return _WEAK_COPYLEFT if _COPYLEFT <= openness < _WEAK_COPYLEFT else openness
