"""Standard notice templates for common licences, as published by their stewards."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence notice's text, with the phrases required for a match and those that exclude it."""

    label: str
    text: str
    required: tuple[str, ...]
    excluded: tuple[str, ...] = ()


# Licence names that are labelled wherever they occur, even outside a notice.
LICENCE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met: 1. Redistributions of source code"
    " must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,"
    " this list of conditions and the following disclaimer in the documentation and/or other"
    " materials provided with the distribution."
)
_BSD_PHRASES = ("redistribution and use", "must reproduce the above copyright notice")


def _gnu_templates(label: str, name: str, version: str) -> list[Template]:
    """Build the long and short notice templates for one version of a GNU licence."""
    long_notice = (
        "is free software: you can redistribute it and/or modify it under the terms of the"
        f" {name} as published by the Free Software Foundation, either version {version} of the"
        " License"
    )
    short_notice = f"licensed under the {name}, version {version}"
    required_phrases = name, f"version {version}"
    return [
        Template(label, long_notice, required_phrases),
        Template(label, short_notice, required_phrases),
    ]


def _creative_commons_templates(code: str, name: str) -> list[Template]:
    """Build the abbreviated and full notice templates for a Creative Commons 4.0 licence."""
    label = f"cc-{code.lower()}-4.0"
    return [
        Template(label, f"Licensed under CC {code} 4.0", (f"CC {code} 4.0",)),
        Template(
            label,
            f"licensed under a Creative Commons {name} 4.0 International License",
            (f"Creative Commons {name} 4.0",),
        ),
    ]


TEMPLATES = (
    Template("mit", "Released under the MIT License", ("under the MIT License",)),
    Template("mit", "Licensed under the MIT License", ("under the MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
        ("permission is hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License, Version 2.0",),
    ),
    *_gnu_templates("gpl-2.0", "GNU General Public License", "2"),
    *_gnu_templates("gpl-3.0", "GNU General Public License", "3"),
    *_gnu_templates("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    *_gnu_templates("lgpl-3.0", "GNU Lesser General Public License", "3"),
    *_gnu_templates("agpl-3.0", "GNU Affero General Public License", "3"),
    Template("bsd-2-clause", _BSD, _BSD_PHRASES, excluded=("endorse or promote",)),
    Template(
        "bsd-3-clause",
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors"
        " may be used to endorse or promote products derived from this software without specific"
        " prior written permission.",
        (*_BSD_PHRASES, "endorse or promote"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
        ("with or without fee is hereby granted, provided that",),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    *_creative_commons_templates("BY", "Attribution"),
    *_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_creative_commons_templates("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    *_creative_commons_templates("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved", ("all rights reserved",)),
)
