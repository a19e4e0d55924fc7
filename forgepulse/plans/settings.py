"""Settings of the archive being served.

These are configuration values of the deployment, not data rules: the owner an event defaults to
when it is submitted without one, the site that fork links are built on, and the report defaults.
"""

DEFAULT_OWNER = "hollowpine-labs"
SITE = "https://forge.example"
WINDOW_DAYS = 14
REPORT_LIMIT = 25
EVENT_LIST_LIMIT = 50
