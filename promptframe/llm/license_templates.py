"""Text templates for detecting common licenses."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One sentence from a license or its notice. Similarly worded licenses share a ``family``.

    ``signature`` is the phrase that distinguishes this license from others and from ordinary prose.
    """

    label: str
    family: str
    text: str
    signature: str


def _parse_template(label: str, family: str, annotated_text: str) -> LicenseTemplate:
    """Build a template from a sentence whose signature is enclosed in square brackets."""
    signature = annotated_text[
        annotated_text.index("[") + 1 : annotated_text.index("]")
    ]
    return LicenseTemplate(
        label, family, annotated_text.replace("[", "").replace("]", ""), signature
    )


# License names that match wherever they appear as a contiguous phrase, mapped to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_TITLES = {
    "gpl": "GNU [General Public License]",
    "lgpl": "GNU [Lesser General Public License]",
    "agpl": "GNU [Affero General Public License]",
    "gfdl": "GNU [Free Documentation License]",
}
_GNU_NOTICES = (
    "This work is licensed under the {}",
    "you can redistribute it and/or modify it under the terms of the {} as published by the Free"
    " Software Foundation",
    "You should have received a copy of the {} along with this program",
)
_CREATIVE_COMMONS_TITLES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# Sentences from the public texts and standard notices of other licenses, keyed by (label, family).
_SENTENCES = {
    ("mit", "permissive"): (
        "under the [MIT License]",
        "Permission is [hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files, to deal in the Software without restriction",
    ),
    ("isc", "permissive"): (
        "under the [ISC License]",
        "Permission to use, copy, modify, and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    ("bsd", "bsd"): (
        "under the [BSD] License",
        "Redistribution and use in [source and binary forms], with or without modification, are"
        " permitted provided that the following conditions are met",
    ),
    ("apache", "versioned"): ("Licensed under the [Apache License], Version 2.0",),
    ("mpl", "versioned"): (
        "under the [Mozilla Public License]",
        "Licensed under the [Mozilla Public License], Version 2.0",
        "This Source Code Form is subject to the terms of the [Mozilla Public License]",
    ),
    ("epl", "versioned"): (
        "under the [Eclipse Public License]",
        "Licensed under the [Eclipse Public License], Version 2.0",
        "This program and the accompanying materials are made available under the terms of the"
        " [Eclipse Public License]",
    ),
    ("unlicense", "public domain"): (
        "This is [free and unencumbered] software released into the public domain",
    ),
    ("cc0", "public domain"): ("[CC0] 1.0 Universal Public Domain Dedication",),
    ("all-rights-reserved", "reserved"): ("[All rights reserved]",),
}

TEMPLATES = (
    *(
        _parse_template(*key, text)
        for key, texts in _SENTENCES.items()
        for text in texts
    ),
    *(
        _parse_template(label, "versioned", notice.format(title))
        for label, title in _GNU_TITLES.items()
        for notice in _GNU_NOTICES
    ),
    *(
        _parse_template(label, "creative commons", f"Licensed under {name}")
        for label, title in _CREATIVE_COMMONS_TITLES.items()
        for name in (f"[{label}]", f"[Creative Commons {title}] License")
    ),
)
