"""Regular expression rules for secret detection."""

import hashlib
from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression whose leftmost non-overlapping matches are findings of one ``kind``.

    The pattern must not match the empty string. A match is dropped if its capture ``group`` has fewer than
    ``min_length`` characters. ``keyword`` is a substring of every match, used only as a fast prefilter.
    """

    kind: str
    pattern: str
    keyword: str = ""
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """Hash of the rule's fields, so that any edit to the rule triggers a rescan."""
        return int.from_bytes(
            hashlib.sha256(repr(astuple(self)).encode()).digest()[:8], signed=True
        )


# Credential assignments, access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}", "AKIA"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)

# Documented formats for private keys, JWTs, URL credentials and provider-specific API keys.
_PRIVATE_KEY_LABEL = "[A-Z ]{0,32}PRIVATE KEY(?: BLOCK)?-----"
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_PRIVATE_KEY_LABEL}(?:(?>(?s:.*?)-----)END {_PRIVATE_KEY_LABEL})?",
        "-----BEGIN",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", ".eyJ"
    ),
    SecretRule("url_login", r"(?<=://)[^\s/?#:@]++:[^\s/?#@]++(?=@)", "://"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}", "_"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}", "xox"),
    SecretRule("stripe", "[sr]k_live_[A-Za-z0-9]{16,}", "k_live_"),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES
