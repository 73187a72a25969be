"""Notice templates used for licence detection."""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

# After lowercasing, a word is a run of digits, lowercase letters and non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Lowercases text and replaces all separators with spaces in a single translate call.
NORMALIZATION_TABLE = (
    ascii_uppercase + _SEPARATORS,
    ascii_lowercase + " " * len(_SEPARATORS),
)


def tokenize_license(text: str) -> list[str]:
    """Split template text into words using the same rules as for documents."""
    return [
        word
        for word in text.translate(str.maketrans(*NORMALIZATION_TABLE)).split(" ")
        if word
    ]


@dataclass(frozen=True)
class LicenseTemplate:
    """A licence notice template. Braces mark key phrases, which must match word for word.

    Matched words may be up to `drift` positions away from their offset in the notice.
    """

    label: str
    notice: str
    drift: int = 3

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(f"The notice of {self.label} needs a key phrase in braces")

    @property
    def words(self) -> list[str]:
        """The tokenized notice."""
        return tokenize_license(self.notice)

    @property
    def key_phrases(self) -> list[list[str]]:
        """The tokenized key phrases."""
        return [
            tokenize_license(phrase) for phrase in re.findall(r"\{(.*?)\}", self.notice)
        ]

    @property
    def is_base(self) -> bool:
        """Whether the template is a single exact phrase whose occurrences can be counted."""
        return self.drift == 0 and self.key_phrases == [self.words]


# Three exact base phrases, followed by the standard notices of common licences.
TEMPLATES = (
    LicenseTemplate("cc-by", "{CC BY}", drift=0),
    LicenseTemplate("gpl", "{General Public License}", drift=0),
    LicenseTemplate("reserved", "{All rights reserved}", drift=0),
    LicenseTemplate(
        "agpl", "under the terms of the GNU {Affero General Public License}"
    ),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    LicenseTemplate("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "{SPDX-License-Identifier: BSD}"),
    LicenseTemplate("cc-by", "licensed under a {Creative Commons Attribution} License"),
    LicenseTemplate("cc-by-nc", "{CC BY-NC}"),
    LicenseTemplate("cc-by-nc", "{Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc-by-nd", "{Creative Commons Attribution-NoDerivatives}"),
    LicenseTemplate("cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate("cc-by-sa", "{Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("gpl-2.0", "GNU {General Public License, version 2}"),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; either "
        "{version 2} of the License",
    ),
    LicenseTemplate("gpl-3.0", "GNU {General Public License, version 3}"),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, either "
        "{version 3} of the License",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the GNU {Lesser General Public License}"
    ),
    LicenseTemplate("mit", "under the {MIT License}"),
    LicenseTemplate(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    LicenseTemplate("mit", "{SPDX-License-Identifier: MIT}"),
    LicenseTemplate("mpl-2.0", "the terms of the {Mozilla Public License}, v. {2.0}"),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered software} released into the public domain",
    ),
)
