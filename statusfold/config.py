"""Vocabulary of the French species-status registries and tunables of the jobs.

Every value here must match the registries' own spelling exactly: the jobs
compare text byte for byte, so case, accents and Unicode form matter.
"""

from __future__ import annotations

from dataclasses import dataclass

# Kingdom labels of the name registry (column REGNE).
ANIMALIA = "Animalia"
PLANTAE = "Plantae"

# Status type labels (column LB_TYPE_STATUT) used by the checklists.
LRN = "Liste rouge nationale"
LRR = "Liste rouge régionale"
DH = "Directive Habitat"
DO = "Directive Oiseaux"
PN = "Protection nationale"
PR = "Protection régionale"
PD = "Protection départementale"
ZNIEFF = "ZNIEFF Déterminantes"

# The eight labels above, in the order a status inventory lists them.
USED_STATUS_TYPES = (LRN, DH, DO, PN, LRR, PR, PD, ZNIEFF)

# Territory labels that count as national for the fauna checklist.
NATIONAL_TERRITORIES = ("France métropolitaine", "France")

# Rank codes kept by each checklist: species down to forms; flora adds families and genera.
FAUNA_RANKS = ("ES", "SSES", "VAR", "SVAR", "FO")
FLORA_RANKS = ("FM", "GN", "ES", "SSES", "VAR", "SVAR", "FO")

# Presence codes (column FR) meaning the taxon occurs in mainland France.
MAINLAND_PRESENCE = ("B", "C", "D", "E", "I", "J", "M", "P", "Q", "S")

# Rank code of population lines in the bird red lists.
POPULATION_RANK = "POP"

# Classes and vernacular group that the newer Auvergne-Rhône-Alpes red list re-assesses.
AURA_OVERRIDE_CLASSES = ("Aves", "Mammalia", "Amphibia")
AURA_OVERRIDE_GROUP = "Reptiles"
BIRD_CLASS = "Aves"

# Region names that select a patched source.
AURA_REGION = "Auvergne-Rhône-Alpes"
PACA_REGION = "Provence-Alpes-Côte-d'Azur"

# Flag written for taxa determinant for the natural-areas inventory.
ZNIEFF_FLAG = "Oui"

# Token written for a missing code inside a concatenation.
MISSING_CODE = "NA"

# Display groups of the fauna checklist: first matching rule wins.
# Each rule: (group, ORDRE equals, CLASSE equals, ORDRE differs from, HABITAT in, GROUP2_INPN equals).
FAUNA_GROUP_RULES = (
    ("Orthoptères", "Orthoptera", None, None, None, None),
    ("Mammifères", None, "Mammalia", "Chiroptera", (3, 8), None),
    ("Coléoptères", "Coleoptera", None, None, None, None),
    ("Odonates", "Odonata", None, None, None, None),
    ("Amphibiens", None, "Amphibia", None, None, None),
    ("Avifaune", None, "Aves", None, None, None),
    ("Reptiles", None, None, None, None, "Reptiles"),
    ("Lépidoptères", "Lepidoptera", None, None, None, None),
    ("Chiroptères", "Chiroptera", None, None, None, None),
)


@dataclass(frozen=True)
class Family:
    """One status family: the facts it reads and how it folds them per taxon.

    ``code_col``/``det_col`` name the two output columns; ``distinct_codes``
    keeps only the first occurrence of each code; ``det_sep`` joins remarks.
    """

    code_col: str
    det_col: str
    status_type: str
    distinct_codes: bool = False
    code_sep: str = ", "
    det_sep: str = ", "
    exclude_birds: bool = False


# National families of each checklist, in the order their columns are published.
FAUNA_NATIONAL = (
    Family("PN", "PN_det", PN),
    Family("LRN", "LRN_det", LRN, exclude_birds=True),
    Family("DH", "DH_det", DH, distinct_codes=True),
    Family("DO", "DO_det", DO, distinct_codes=True),
)
FLORA_NATIONAL = (
    Family("PN", "PN_det", PN),
    Family("LRN", "LRN_det", LRN),
    Family("DH", "DH_det", DH, distinct_codes=True),
)

# Seasons of the national bird red lists and the column prefix each one fills.
BIRD_SEASONS = (("N", "LRN_N"), ("H", "LRN_H"), ("P", "LRN_P"))

# Published column order of the four outputs.
FAUNA_LIST_COLUMNS = (
    "Groupe", "CD_REF", "LB_NOM", "NOM_COMPLET", "NOM_VERN", "CLASSE", "ORDRE", "FAMILLE",
    "PN", "PN_det", "LRN", "LRN_det", "LRN_N", "LRN_N_det", "LRN_H", "LRN_H_det",
    "LRN_P", "LRN_P_det", "DH", "DH_det", "DO", "DO_det",
)
FAUNA_REGION_COLUMNS = (
    "REGION", "CD_REF", "PR", "PR_det", "LRR", "LRR_det", "LRR_N", "LRR_N_det",
    "LRR_H", "LRR_H_det", "LRR_P", "LRR_P_det", "ZNIEFF", "ZNIEFF_det",
)
FLORA_LIST_COLUMNS = (
    "CD_REF", "LB_NOM", "NOM_COMPLET", "NOM_VERN", "CLASSE", "ORDRE", "FAMILLE",
    "PN", "PN_det", "LRN", "LRN_det", "DH", "DH_det",
)
FLORA_REGION_COLUMNS = (
    "REGION", "CD_REF", "PR", "PR_det", "LRR", "LRR_det", "PD", "PD_det", "ZNIEFF", "ZNIEFF_det",
)

# Columns of the fauna checklist that are dictionary-coded when published.
FAUNA_LIST_CODED = (
    "Groupe", "CLASSE", "ORDRE", "FAMILLE", "PN", "PN_det", "DH", "DH_det", "DO", "DO_det",
    "LRN", "LRN_det", "LRN_N", "LRN_N_det", "LRN_H", "LRN_H_det", "LRN_P", "LRN_P_det",
)

# Session settings that tune skew handling (read with ``spark.conf.get``).
BUCKET_ROWS_KEY = "statusfold.skew.bucketRows"
DEFAULT_BUCKET_ROWS = 1_000_000
