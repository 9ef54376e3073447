"""Synthetic credentials and hard negatives for training the secret tagger.

Real secrets cannot be stored as training data, so random values in common public formats are used instead.
"""

import re
from random import Random
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

# In the templates below, the placeholder <x12> expands to 12 random characters from alphabet x.
ALPHABETS = {
    "a": ascii_letters + digits,
    "b": ascii_letters + digits + "+/",
    "d": digits,
    "h": digits + "abcdef",
    "H": digits + "ABCDEF",
    "l": ascii_lowercase,
    "u": ascii_letters + digits + "-_",
    "U": ascii_uppercase + digits,
}

# Keys count as secrets in any context; passwords only count after a keyword that indicates a secret.
KEY_TEMPLATES = (
    "<h32>",
    "<h40>",
    "<h64>",
    "<H32>",
    "<H40>",
    "<a20>",
    "<a24>",
    "<a32>",
    "<a48>",
    "<b40>",
    "<u43>",
    "AKIA<U16>",
    "ghp_<a36>",
    "sk-<a48>",
    "sk_live_<a24>",
    "xoxb-<d11>-<d12>-<a24>",
    "AIza<u35>",
    "eyJ<a17>.eyJ<u60>.<u43>",
)
PASSWORD_TEMPLATES = (
    "<l6><d2>",
    "<a9><d1>",
    "<d1><a13>",
    "<l5><d4>",
    "<a5><d1>-<a5><d1>",
    "<l4><d1>_<a6><d1>",
)
SECRET_CONTEXT_TEMPLATES = (
    'password = "{}"',
    "passwd: {}",
    "pwd={}",
    "the password is {}",
    "my passphrase is {}",
    "--password {}",
    "DB_PASS={}",
    'token = "{}"',
    "access_token={}",
    '"client_secret": "{}"',
    "SECRET_KEY = '{}'",
    "api_key: {}",
    "X-Api-Key: {}",
    "Authorization: Bearer {}",
    "private_key={}",
    "credentials: {}",
    "postgres://app:{}@db.example",
)
NEUTRAL_CONTEXT_TEMPLATES = (
    "{}",
    "{}",
    '"{}"',
    "({})",
    "value = {}",
    'name = "{}"',
    "id: {}",
    "see {}",
    "it is {}",
    "{}!",
)
HARD_NEGATIVE_TEMPLATES = (
    "<d16>",
    "<d4> <d4> <d4> <d4>",
    "<d4>-<d2>-<d2>",
    "<d4>-<d2>-<d2>T<d2>:<d2>:<d2>Z",
    "<d3>.<d2>.<d3>.<d1>",
    "+<d1> (<d3>) <d3>-<d4>",
    "v<d1>.<d2>.<d1>",
    "<d6>",
    "<l4><d1>",
    "<l3><d3>",
    "#<h6>",
    "<l9>_<l7>",
    "<l26>",
    "<l7>.<d2>@<l4><d1>.example.org",
    "https://example.org/<l8>/<d5>?page=<d1>",
    "<h8>-<h4>-<h4>-<h4>-<h12>",
    "getT<l6>ByN<l7>Id",
    "AbstractS<l8>ProxyF<l6>",
    "MAX_RETRY_COUNT",
    "INTERNATIONALISATION",
)
HARD_NEGATIVE_PHRASES = (
    "the password is required",
    "reset your password today",
    "a token of thanks",
    "the secret is out",
    "password = None",
    "token = null",
    "the key to success",
    "each token has 4 bytes",
    "the bearer of news",
)


def generate_secret(rng: Random) -> tuple[str, str, str]:
    """Generate a random secret with its surrounding context, as `(prefix, secret, suffix)`."""
    is_key = rng.random() < 0.6
    context_templates = (
        NEUTRAL_CONTEXT_TEMPLATES
        if is_key and rng.random() < 0.6
        else SECRET_CONTEXT_TEMPLATES
    )
    prefix, suffix = rng.choice(context_templates).split("{}")
    return (
        prefix,
        _fill_template(
            rng.choice(KEY_TEMPLATES if is_key else PASSWORD_TEMPLATES), rng
        ),
        suffix,
    )


def generate_hard_negative(rng: Random) -> str:
    """Generate a random phrase that resembles a secret or its context but contains no secret."""
    if rng.random() < 0.2:
        return rng.choice(HARD_NEGATIVE_PHRASES)
    return rng.choice(NEUTRAL_CONTEXT_TEMPLATES).format(
        _fill_template(rng.choice(HARD_NEGATIVE_TEMPLATES), rng)
    )


def _fill_template(template: str, rng: Random) -> str:
    return re.sub(
        r"<(\w)(\d+)>",
        lambda match: "".join(rng.choices(ALPHABETS[match[1]], k=int(match[2]))),
        template,
    )
