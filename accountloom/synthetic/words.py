"""Fictional names and phrases for synthetic data."""

FIRST_NAMES = tuple(
    prefix + suffix
    for prefix in (
        "Al",
        "Bren",
        "Cor",
        "Dav",
        "El",
        "Fen",
        "Gal",
        "Hal",
        "Is",
        "Jor",
        "Kes",
        "Lor",
    )
    for suffix in ("a", "en", "ia", "is", "o", "wyn")
)
LAST_NAMES = tuple(
    prefix + suffix
    for prefix in (
        "Ash",
        "Birch",
        "Cald",
        "Dun",
        "Fair",
        "Glen",
        "Hart",
        "Marsh",
        "Oak",
        "Thorn",
    )
    for suffix in ("brook", "by", "dale", "field", "holt", "mere", "stead", "worth")
)

DEAL_TYPES = {
    "Financial Services": ("Ledger Insights", "Audit Trail Add-on", "Branch Reporting"),
    "Healthcare": ("Care Team Workspace", "Referral Tracking", "Clinic Rollout"),
    "Retail": ("Store Dashboards", "Loyalty Module", "Seasonal Capacity"),
    "Manufacturing": ("Plant Telemetry", "Supplier Scorecards", "Shift Planning"),
    "Technology": ("Embedded Reports", "Developer Seats", "Usage Metering"),
}
OTHER_DEAL_TYPES = ("Starter Plan", "Yearly Renewal", "Extra Seats")

CASE_SUBJECTS = {
    "Financial Services": (
        "Month-end report shows stale balances",
        "Statement export stops halfway",
        "Approver cannot open the audit log",
        "Currency column is rounded",
    ),
    "Healthcare": (
        "Referral list loads slowly",
        "Ward filter hides new entries",
        "Night shift is signed out too soon",
        "Appointment import skips rows",
    ),
    "Retail": (
        "Store totals differ from the tills",
        "Promotion calendar will not save",
        "Returns are counted twice",
        "Stock alert arrives a day late",
    ),
    "Manufacturing": (
        "Line sensors drop out overnight",
        "Shift plan prints without names",
        "Supplier upload is refused",
        "Scrap rate chart is empty",
    ),
    "Technology": (
        "Webhook retries never stop",
        "Embedded chart ignores the theme",
        "Usage meter lags behind",
        "Sandbox will not reset",
    ),
}
OTHER_CASE_SUBJECTS = (
    "Cannot invite a colleague",
    "Invoice address is out of date",
    "Dashboard is slow to open",
    "Scheduled email did not arrive",
)

TECH_STACKS = (
    "Quillbase,Ferrytask",
    "Quillbase,Lumenboard,Tidecache",
    "Orbitstore,Pinecast",
    "Orbitstore,Ferrytask,Slatequery",
    "Slatequery,Lumenboard",
    "Harborflow,Tidecache,Pinecast",
    "Harborflow,Quillbase",
    "Emberlang,Orbitstore,Lumenboard",
    "Emberlang,Slatequery",
    "Mossgrid,Harborflow,Ferrytask,Tidecache",
)
