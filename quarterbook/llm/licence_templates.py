"""Text templates for licence detection. Braces mark required phrases."""

from typing import NamedTuple


class Template(NamedTuple):
    """A text pattern for the licence `label`. `kind` is either `name` or `notice`."""

    label: str
    kind: str
    wording: str


# Licence names, matched wherever their words appear consecutively.
NAMES = (
    Template("gpl", "name", "{GNU General Public License}"),
    Template("apache", "name", "{Apache License}"),
    Template("cc-by", "name", "{CC BY}"),
    Template("mit", "name", "{MIT License}"),
)

# Standard notices and opening sentences of common licences, by lowercase SPDX identifier.
_NOTICES = (
    ("agpl-3.0", "under the terms of the {GNU Affero General Public License}"),
    ("apache-2.0", "Licensed under the {Apache License}, Version {2.0}"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    ("cc-by-4.0", "Licensed under {CC BY 4.0}"),
    (
        "cc-by-4.0",
        "licensed under a {Creative Commons Attribution 4.0} International License",
    ),
    ("cc-by-nc-4.0", "Licensed under {CC BY-NC 4.0}"),
    (
        "cc-by-nc-4.0",
        "{Creative Commons Attribution-NonCommercial 4.0} International License",
    ),
    ("cc-by-nd-4.0", "Licensed under {CC BY-ND 4.0}"),
    ("cc-by-sa-4.0", "Licensed under {CC BY-SA 4.0}"),
    (
        "cc-by-sa-4.0",
        "{Creative Commons Attribution-ShareAlike 4.0} International License",
    ),
    ("cc0-1.0", "{CC0 1.0} Universal"),
    ("epl", "made available under the terms of the {Eclipse Public License}"),
    ("gpl-2.0", "licensed under the {GNU General Public License}, {version 2}"),
    (
        "gpl-2.0",
        "under the terms of the {GNU General Public License} as published by the Free "
        "Software Foundation; either {version 2} of the License",
    ),
    ("gpl-3.0", "licensed under the {GNU General Public License}, {version 3}"),
    (
        "gpl-3.0",
        "under the terms of the {GNU General Public License} as published by the Free "
        "Software Foundation, either {version 3} of the License",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    ("lgpl", "under the terms of the {GNU Lesser General Public License}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of "
        "this software and {associated documentation files}",
    ),
    ("mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    ("all-rights-reserved", "{All rights reserved}"),
)

TEMPLATES = NAMES + tuple(
    Template(label, "notice", wording) for label, wording in _NOTICES
)
