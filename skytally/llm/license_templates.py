"""License detection templates, written in the SPDX License List template markup."""

from typing import NamedTuple


class Template(NamedTuple):
    name: str
    label: str
    markup: str


def _optional(words: str) -> str:
    return f"<<beginOptional>>{words}<<endOptional>>"


def _any_of(name: str, *alternatives: str) -> str:
    return f'<<var;name="{name}";match="{"|".join(alternatives)}">>'


_GRANT_VERB = _any_of(
    "verb",
    "licensed",
    "licenced",
    "released",
    "distributed",
    "available",
    "provided",
    "published",
)
_LICENSED_UNDER = f"{_GRANT_VERB} under {_optional('the terms of')} {_any_of('article', 'the', 'a', 'an', '')}"
_LICENSE = _any_of("spelling", "license", "licence")
_COPYRIGHT_HOLDER = '<<var;name="holder";match=".+">>'
_AS_PUBLISHED = _optional(
    f"as published by the Free Software Foundation, {_optional('either')}"
)


def _version(number: int) -> str:
    return _any_of(
        "version", f"version {number}", f"v{number}", f"v. {number}", f"{number}"
    )


def _build_gnu_template(label: str, variant: str, version: int) -> Template:
    markup = f"under {_optional('the terms of')} the GNU {variant} General Public {_LICENSE} {_AS_PUBLISHED}"
    return Template(f"{label} notice", label, f"{markup} {_version(version)}")


def _build_creative_commons_template(
    label: str, short_name: str, full_name: str
) -> Template:
    name = _any_of("name", f"CC {short_name}", f"Creative Commons {full_name}")
    return Template(
        f"{label} notice",
        label,
        f"{_LICENSED_UNDER} {name} {_any_of('version', '2.0', '2.5', '3.0', '4.0')}",
    )


# Short phrases in which every word is mandatory.
PHRASES = (
    Template("mit phrase", "mit", "under the MIT License"),
    Template("apache-2 phrase", "apache-2", "Apache License, Version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "CC BY-NC"),
)

# Standard license notices, and the grant clauses of short licenses.
NOTICES = (
    Template(
        "mit notice", "mit", f"{_LICENSED_UNDER} MIT {_optional('style')} {_LICENSE}"
    ),
    Template(
        "apache-2 notice",
        "apache-2",
        f"{_LICENSED_UNDER} Apache {_optional(_LICENSE)} {_version(2)}.0",
    ),
    Template(
        "mpl-2 notice",
        "mpl-2",
        f"subject to the terms of the Mozilla Public {_LICENSE}, {_version(2)}.0",
    ),
    _build_gnu_template("gpl-2", "", 2),
    _build_gnu_template("gpl-3", "", 3),
    _build_gnu_template("lgpl-2", _any_of("edition", "Lesser", "Library"), 2),
    _build_gnu_template("lgpl-3", "Lesser", 3),
    _build_gnu_template("agpl-3", "Affero", 3),
    _build_creative_commons_template("cc-by", "BY", "Attribution"),
    _build_creative_commons_template("cc-by-sa", "BY-SA", "Attribution-ShareAlike"),
    _build_creative_commons_template("cc-by-nd", "BY-ND", "Attribution-NoDerivatives"),
    _build_creative_commons_template("cc-by-nc", "BY-NC", "Attribution-NonCommercial"),
    _build_creative_commons_template(
        "cc-by-nc-sa", "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    Template(
        "reservation",
        "all-rights-reserved",
        f"{_optional(f'Copyright {_COPYRIGHT_HOLDER}')} All rights reserved.",
    ),
    Template(
        "unlicense grant",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "mit grant",
        "mit",
        f"""Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="software";match=".+">>, to deal in the {_any_of("work", "Software", "Materials")} without
        restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies""",
    ),
    Template(
        "isc grant",
        "isc",
        f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.""",
    ),
    Template(
        "bsd grant",
        "bsd",
        f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: {_optional("1.")} Redistributions of source code must retain the
        above copyright notice, this list of conditions and the following disclaimer.""",
    ),
    Template(
        "bsd-3 clause",
        "bsd-3",
        f"""Neither the name of {_COPYRIGHT_HOLDER} nor the names of {_optional("its")} contributors may be used to endorse or
        promote products derived from this software without specific prior written permission.""",
    ),
)
