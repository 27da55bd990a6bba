"""Wording of common licenses and license notices, with markup for what may differ.

[[ ... ]] may be left out, and <<n>> stands for up to n words of any wording,
such as a holder's name.  All other words are mandatory.  Each text opens with
at least two mandatory words.
"""

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice [[(including the next paragraph)]] shall be included in all
copies or substantial portions of the Software.
"""

_MIT_WARRANTY = """
The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the
warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall <<12>> be liable
for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or
in connection with the software or the use or other dealings in the software.
"""

_BSD_TWO_CLAUSES = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: [[1]] [[a]] Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. [[2]] [[b]] Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""

_BSD_NO_ENDORSEMENT = """
[[3]] [[c]] Neither the name of <<12>> nor the names of <<6>> contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""

_BSD_WARRANTY = """
This software is provided by <<12>> "as is" and any express or implied warranties, including, but not limited to, the
implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall <<12>> be
liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited
to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused
and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise)
arising in any way out of the use of this software, even if advised of the possibility of such damage.
"""

_ISC = """
Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
The software is provided "as is" and <<12>> disclaims all warranties with regard to this software including all implied
warranties of merchantability and fitness. In no event shall <<12>> be liable for any special, direct, indirect, or
consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of
contract, negligence or other tortious action, arising out of or in connection with the use or performance of this
software.
"""

_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable
for any damages arising from the use of this software. Permission is granted to anyone to use this software for any
purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
restrictions: [[1]] The origin of this software must not be misrepresented; you must not claim that you wrote the original
software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
is not required. [[2]] Altered source versions must be plainly marked as such, and must not be misrepresented as being the
original software. [[3]] This notice may not be removed or altered from any source distribution.
"""

_APACHE_NOTICE = """
Licensed under the Apache License, Version 2.0 [[(the "License"); you may not use this file except in compliance with the
License. You may obtain a copy of the License at <<12>> Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations under the License.]]
"""

_GPL_NOTICE = """
is free software [[:]] you can redistribute it and/or modify it under the terms of the GNU General Public License as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
[[<<6>> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.]]
"""

#: License notices and whole texts by label.
TEMPLATES = {
    "apache-2.0": [_APACHE_NOTICE],
    "mit": ["released under the MIT license", "licensed under the MIT license", _MIT_GRANT + _MIT_WARRANTY],
    "isc": [_ISC],
    "zlib": [_ZLIB],
    "bsd-2-clause": [_BSD_TWO_CLAUSES + _BSD_WARRANTY],
    "bsd-3-clause": [_BSD_TWO_CLAUSES + _BSD_NO_ENDORSEMENT + _BSD_WARRANTY],
    "gpl-3.0": ["licensed under the GNU General Public License version 3 [[or later]]",
                "licensed under the terms of the GNU General Public License [[as published by the Free Software Foundation]] version 3",
                _GPL_NOTICE.format(version=3)],
    "gpl-2.0": ["licensed under the GNU General Public License version 2 [[or later]]", _GPL_NOTICE.format(version=2)],
    "cc-by-4.0": ["licensed under [[a]] [[the]] [[Creative Commons]] CC BY 4.0",
                  "licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc-4.0": ["licensed under [[a]] [[the]] [[Creative Commons]] CC BY-NC 4.0"],
    "cc-by-sa-4.0": ["licensed under [[a]] [[the]] [[Creative Commons]] CC BY-SA 4.0"],
    "all-rights-reserved": ["copyright c <<8>> all rights reserved"],
}
