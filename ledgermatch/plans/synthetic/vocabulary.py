"""Sample values for generating synthetic records. All names are fictional."""

from ledgermatch.schemas import APPROVED, DENIED, OVERDUE, PAID, PENDING, UNPAID

GIVEN_NAMES = """
    Ada Amir Bea Bruno Carmen Chidi Dana Dmitri Elif Emil Farah Felix Greta Hana Hugo Ines Ivan Jonas
    June Kai Lena Luis Mara Milo Nadia Noor Omar Opal Pavel Priya Rosa Sami Tess Theo Uma Vera Wen Yara
""".split()

# A family name is one of these stems followed by one of these endings.
FAMILY_NAME_STEMS = "Alder Birch Cald Dun Elm Fair Gold Hart Ink Kes Lark Marl North Oak Pen Rook Stan Thorn".split()
FAMILY_NAME_ENDINGS = "bury by combe croft dale field ford gate hurst ley mere stead ton wick wood worth".split()

STATES = "AL AZ CA CO CT FL GA IL KY LA MI MN NV NY OH OK OR SC TX UT".split()
PLANS = ("Essential", "Standard", "Premier", "Family", "Senior", "High Deductible")

PROVIDERS = (
    "Aldermere Hospital",
    "Birchgate Surgery",
    "Caldwick Imaging",
    "Dr. Noor Penhurst",
    "Dr. Theo Rookley",
    "Elmstead Walk-In",
    "Larkfield Laboratories",
    "Marlcombe Family Practice",
    "St. Odile's Infirmary",
)
INSURERS = (
    "Dunmere Mutual",
    "Fairhurst Assurance",
    "Hartcroft Health",
    "Kesworth Benefit Fund",
    "Oakstead Cover",
    "Thorngate Union",
)
PAYMENT_METHODS = ("Bank Transfer", "Card", "Cheque", "Direct Debit", "Online Portal")

# Relative frequencies of the statuses.
CLAIM_STATUS_WEIGHTS = {APPROVED: 7, PENDING: 2, DENIED: 1}
PAYMENT_STATUS_WEIGHTS = {PAID: 7, UNPAID: 2, OVERDUE: 1}
