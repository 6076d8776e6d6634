"""Identifiers of the SPDX license list, as files declare them, and their labels."""

from __future__ import annotations

_CC = ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")

#: Identifiers whose license belongs to a family that is also known by name.
_OF_FAMILIES = {
    "agpl-3": "AGPL-3.0",
    "lgpl-3": "LGPL-3.0",
    "lgpl-2.1": "LGPL-2.1",
    "lgpl": "LGPL-2.0",
    "gpl-3": "GPL-3.0",
    "gpl-2": "GPL-2.0",
    "gpl": "GPL-1.0",
    "gfdl": "GFDL-1.1 GFDL-1.2 GFDL-1.3",
    "apache-2": "Apache-2.0",
    "apache-1.1": "Apache-1.1",
    "apache": "Apache-1.0",
    "mit-0": "MIT-0",
    "mit": "MIT X11",
    "bsd-4": "BSD-4-Clause BSD-4-Clause-UC BSD-4-Clause-Shortened",
    "bsd-3": "BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-3-Clause-Attribution BSD-3-Clause-Modification",
    "bsd-2": "BSD-2-Clause BSD-2-Clause-Patent BSD-2-Clause-Views",
    "0bsd": "0BSD",
    "bsd": "BSD-1-Clause BSD-Source-Code BSD-Protection",
    "isc": "ISC",
    "mpl-2": "MPL-2.0 MPL-2.0-no-copyleft-exception",
    "mpl-1.1": "MPL-1.1",
    "mpl": "MPL-1.0",
    "epl-2": "EPL-2.0",
    "epl": "EPL-1.0",
    "cddl": "CDDL-1.0 CDDL-1.1",
    "cpl": "CPL-1.0",
    "eupl": "EUPL-1.0 EUPL-1.1 EUPL-1.2",
    "artistic-2": "Artistic-2.0",
    "artistic": "Artistic-1.0 Artistic-1.0-Perl Artistic-1.0-cl8",
    "boost": "BSL-1.0",
    "zlib": "Zlib zlib-acknowledgement",
    "unlicense": "Unlicense",
    "wtfpl": "WTFPL",
    "psf": "PSF-2.0 Python-2.0 Python-2.0.1",
    "php": "PHP-3.0 PHP-3.01",
    "ofl": "OFL-1.0 OFL-1.0-RFN OFL-1.0-no-RFN OFL-1.1 OFL-1.1-RFN OFL-1.1-no-RFN",
    "odbl": "ODbL-1.0",
    "odc-by": "ODC-By-1.0",
    "cc0": "CC0-1.0",
    "public-domain": "CC-PDDC",
} | {f"cc-{kind}": " ".join(f"CC-{kind}-{v}" for v in ("1.0", "2.0", "2.5", "3.0", "4.0")) for kind in _CC}

#: Identifiers that are their own label, in lower case.
_OTHERS = """
AAL Abstyles Adobe-2006 Adobe-Glyph ADSL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 Afmparse AGPL-1.0 Aladdin AMDPLPA AML AMPAS
ANTLR-PD APAFML APL-1.0 APSL-1.0 APSL-1.1 APSL-1.2 APSL-2.0 Bahyph Barr Beerware BitTorrent-1.0 BitTorrent-1.1 blessing
BlueOak-1.0.0 Borceux BUSL-1.1 bzip2-1.0.6 C-UDA-1.0 CAL-1.0 Caldera CATOSL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0
CDLA-Sharing-1.0 CECILL-1.0 CECILL-1.1 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CERN-OHL-1.1 CERN-OHL-1.2 CERN-OHL-P-2.0
CERN-OHL-S-2.0 CERN-OHL-W-2.0 ClArtistic CNRI-Jython CNRI-Python Condor-1.1 CPAL-1.0 CPOL-1.02 Crossword CrystalStacker
CUA-OPL-1.0 Cube curl D-FSL-1.0 diffmark DOC Dotseqn DSDP dvipdfm ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 eGenix Elastic-2.0 Entessa
EPICS ErlPL-1.1 etalab-2.0 EUDatagrid Eurosym Fair Frameworx-1.0 FreeImage FSFAP FSFUL FSFULLR FTL Giftware GL2PS Glide Glulxe
gnuplot gSOAP-1.3b HaskellReport Hippocratic-2.1 HPND HPND-sell-variant IBM-pibs ICU IJG ImageMagick iMatix Imlib2 Info-ZIP Intel
Intel-ACPI Interbase-1.0 IPA IPL-1.0 JasPer-2.0 JPNIC JSON LAL-1.2 LAL-1.3 Latex2e Leptonica LGPLLR Libpng libpng-2.0 libtiff
LiLiQ-P-1.1 LiLiQ-R-1.1 LiLiQ-Rplus-1.1 Linux-OpenIB LPL-1.0 LPL-1.02 LPPL-1.0 LPPL-1.1 LPPL-1.2 LPPL-1.3a LPPL-1.3c MakeIndex
MirOS MIT-advertising MIT-CMU MIT-enna MIT-feh MIT-Modern-Variant MITNFA Motosoto mpich2 MS-PL MS-RL MTLL MulanPSL-1.0
MulanPSL-2.0 Multics Mup NASA-1.3 Naumen NBPL-1.0 NCSA Net-SNMP NetCDF Newsletr NGPL NLOD-1.0 NLPL Nokia NOSL Noweb NPL-1.0
NPL-1.1 NPOSL-3.0 NRL NTP O-UDA-1.0 OCCT-PL OCLC-2.0 OGL-UK-1.0 OGL-UK-2.0 OGL-UK-3.0 OGTSL OLDAP-2.7 OLDAP-2.8 OML OpenSSL
OPL-1.0 OSET-PL-2.1 OSL-1.0 OSL-1.1 OSL-2.0 OSL-2.1 OSL-3.0 Parity-6.0.0 Parity-7.0.0 PDDL-1.0 Plexus PolyForm-Noncommercial-1.0.0
PolyForm-Small-Business-1.0.0 PostgreSQL psfrag psutils Qhull QPL-1.0 Rdisc RHeCos-1.1 RPL-1.1 RPL-1.5 RPSL-1.0 RSA-MD RSCPL Ruby
SAX-PD Saxpath SCEA Sendmail SGI-B-1.0 SGI-B-1.1 SGI-B-2.0 SHL-0.5 SHL-0.51 SimPL-2.0 SISSL SISSL-1.2 Sleepycat SMLNJ SMPPL SNIA
Spencer-86 Spencer-94 Spencer-99 SPL-1.0 SSPL-1.0 SugarCRM-1.1.3 SWL TAPR-OHL-1.0 TCL TCP-wrappers TMate TORQUE-1.1 TOSL
Unicode-3.0 Unicode-DFS-2015 Unicode-DFS-2016 Unicode-TOU UPL-1.0 Vim VOSTROM VSL-1.0 W3C W3C-19980720 W3C-20150513 Watcom-1.0
Wsuipa Xerox XFree86-1.1 xinetd Xnet xpp XSkat YPL-1.0 YPL-1.1 Zed Zend-2.0 Zimbra-1.3 Zimbra-1.4 ZPL-1.1 ZPL-2.0 ZPL-2.1
"""

IDENTIFIERS = {i: i.lower() for i in _OTHERS.split()} | {i: label for label, own in _OF_FAMILIES.items() for i in own.split()}
