"""Precomputed digests of the built-in licences that are too long to ship as text."""

# Each row is an SPDX identifier and the output of `licenses.describe` for the published text. A licence with an appendix
# has three rows: the full text, the text through the "END OF TERMS AND CONDITIONS" line, and the text before that line.
LONG_LICENSE_DIGESTS = (
    ("Apache-2.0", 8273, "apachelicenseversion", "e05c884bbcfd6bc113a23b21392e2f3c"),
    ("Apache-2.0", 7428, "apachelicenseversion", "7678fa694c8897cc71a1f7b2e330c60c"),
    ("Apache-2.0", 7405, "apachelicenseversion", "4a4db8d7abb1379c42b9c08553ea2338"),
    (
        "Artistic-1.0-Perl",
        4832,
        "theartisticlicensepr",
        "1b04debfe14d091425cfb85409cc151a",
    ),
    ("CC0-1.0", 5583, "creativecommonslegal", "fa3e8f1f68c2fc83ccd7e2fe30995fba"),
    ("GFDL-1.2", 16237, "gnufreedocumentation", "5fa74651ed18ca7d11e631bcdf108747"),
    ("GFDL-1.3", 18252, "gnufreedocumentation", "29f5fb15fe0b6aff1ba51f8b5f8426dd"),
    ("GPL-1.0", 9675, "gnugeneralpubliclice", "47d522661077a07126bd05132d0d7ad3"),
    ("GPL-1.0", 7753, "gnugeneralpubliclice", "f0dee1b219a5aa4e4b441ad6aa451196"),
    ("GPL-1.0", 7730, "gnugeneralpubliclice", "aff42eb2d977424cd3a8117e2c80f0a4"),
    ("GPL-2.0", 14116, "gnugeneralpubliclice", "69a86971b188060a34da9e4809be8ba3"),
    ("GPL-2.0", 11955, "gnugeneralpubliclice", "927c5cff501eda7e5a5270a3845fd9e2"),
    ("GPL-2.0", 11932, "gnugeneralpubliclice", "9b2be4c649045353c6a469d83abfd910"),
    ("GPL-3.0", 27678, "gnugeneralpubliclice", "6859a49822defc8fcb4df918674a8f72"),
    ("GPL-3.0", 25685, "gnugeneralpubliclice", "0260fc98ae304c895da3551aed081685"),
    ("GPL-3.0", 25662, "gnugeneralpubliclice", "422b733c1f6e8d6e76cbbcaea4ebbdce"),
    ("LGPL-2.0", 19895, "gnulibrarygeneralpub", "4475d5eeb27aa677a3567f8d8af9791d"),
    ("LGPL-2.0", 18379, "gnulibrarygeneralpub", "1f15a57a105d67ad4c36d8cc24cf9c9e"),
    ("LGPL-2.0", 18356, "gnulibrarygeneralpub", "1be671a482d0a029f2166f9b90b140a0"),
    ("LGPL-2.1", 20780, "gnulessergeneralpubl", "a2dac85af73b50eb1797726afedf1dad"),
    ("LGPL-2.1", 19266, "gnulessergeneralpubl", "05ef51f21af85afc8ca440ba6a51cb0c"),
    ("LGPL-2.1", 19243, "gnulessergeneralpubl", "7d2d750db78e671aad63bb9cca3c9fc0"),
    ("LGPL-3.0", 5854, "gnulessergeneralpubl", "affd2e5d50a71d8bf2c4a2104c8d28e1"),
    ("MPL-1.1", 18628, "mozillapubliclicense", "98bbc338d8ec836d7db0acf0c680304b"),
    ("MPL-2.0", 11895, "mozillapubliclicense", "d6a5b7c9a8b01166352767e588a3ff85"),
)
