"""Default templates for the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """License text to match and its label. `min_similarity` is 1 minus the fraction of words that may be edited."""

    label: str
    text: str
    min_similarity: float = 0.7


# Names of the three most common licenses, which must match word for word.
LICENSE_NAMES = (
    Template("mit", "MIT License", 1.0),
    Template("apache", "Apache License", 1.0),
    Template("gpl", "General Public License", 1.0),
)

# Other license names and rights statements, which must also match word for word.
OTHER_NAMES = (
    Template("lgpl", "Lesser General Public License", 1.0),
    Template("agpl", "Affero General Public License", 1.0),
    Template("mpl", "Mozilla Public License", 1.0),
    Template("bsd", "BSD 2-Clause", 1.0),
    Template("bsd", "BSD 3-Clause", 1.0),
    Template("cc-by", "CC BY 4.0", 1.0),
    Template("cc-by", "Creative Commons Attribution 4.0", 1.0),
    Template("cc-by-sa", "CC BY-SA", 1.0),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", 1.0),
    Template("cc-by-nc", "CC BY-NC", 1.0),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", 1.0),
    Template("cc0", "CC0 1.0", 1.0),
    Template("proprietary", "All rights reserved", 1.0),
)

# Opening sentences of standard license notices, which are often re-wrapped or lightly edited.
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software",
    ),
)

TEMPLATES = LICENSE_NAMES + OTHER_NAMES + NOTICES
