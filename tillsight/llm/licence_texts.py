"""Wording of common licences: short names, and the notices that files carry."""

from __future__ import annotations

#: Names that stand for a licence wherever they occur, and the licence's label.
NAMES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)

#: Label, usual notice, and phrases that any version of the notice must hold.
NOTICES = (
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
            "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
     ("free software", "terms of the GNU General Public License")),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
             "as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
     ("free software", "terms of the GNU Lesser General Public License")),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
               "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
     ("Apache License", "in compliance with the License")),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
     ("Permission is hereby granted", "to deal in the Software without restriction")),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
            "conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
     ("Redistribution and use in source and binary forms",)),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
            "that the above copyright notice and this permission notice appear in all copies.",
     ("for any purpose with or without fee is hereby granted",)),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
            "this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
     ("terms of the Mozilla Public License",)),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License.", ("Creative Commons Attribution 4.0",)),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
     ("Creative Commons Attribution-ShareAlike",)),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0.", ("CC BY-NC",)),
    ("unlicense", "This is free and unencumbered software released into the public domain.", ("unencumbered software released into the public domain",)),
)
