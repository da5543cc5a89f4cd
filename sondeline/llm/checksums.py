"""Checksum validators for public identifier and credential formats, used to filter out false positives."""

import base64
import hashlib
import string
import zlib

_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "".join(char for char in _BASE62 if char not in "0OIl")
# Bech32 alphabet and generator coefficients (BIP 173).
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)
# OpenPGP CRC-24 initial value and polynomial (RFC 4880).
_CRC24_START = 0xB704CE
_CRC24_POLYNOMIAL = 0x1864CFB


def is_luhn_valid(digits: str) -> bool:
    """Validate a payment card number with the Luhn (mod 10) algorithm."""
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def iban(account: str) -> bool:
    """Validate an IBAN (ISO 13616): with the first four characters moved to the end, it must equal 1 modulo 97."""
    compact = account.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def crc32_base62(token: str) -> bool:
    """Validate a token made of ``prefix_``, a payload, and the payload's CRC-32 as six Base62 digits."""
    payload = token[:-6].partition("_")[2]
    checksum = token[-6:]
    return _number(checksum, _BASE62) == zlib.crc32(payload.encode())


def crc32_hex(token: str) -> bool:
    """Validate a token made of a payload, an underscore, and the payload's CRC-32 as little-endian hex."""
    payload, _, checksum = token.rpartition("_")
    return zlib.crc32(payload.encode()).to_bytes(4, "little").hex() == checksum


def base58check(token: str) -> bool:
    """Validate a Base58Check token: its last four bytes must match the start of the payload's double SHA-256."""
    value = _number(token, _BASE58)
    decoded = bytes(len(token) - len(token.lstrip("1"))) + value.to_bytes(
        (value.bit_length() + 7) // 8
    )
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def bech32(token: str) -> bool:
    """Validate a Bech32 token: a prefix, the separator ``1``, and data ending in a six-character BCH checksum."""
    prefix, _, data = token.lower().rpartition("1")
    values = [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ]
    checksum = 1
    for value in values:
        high_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ value
        for bit, coefficient in enumerate(_BECH32_GENERATOR):
            checksum ^= coefficient * (high_bits >> bit & 1)
    return checksum == 1


def armor_crc24(block: str) -> bool | None:
    """Validate an ASCII-armored OpenPGP block against its optional ``=XXXX`` checksum line; return None if absent."""
    *body, checksum = [
        line
        for line in map(str.strip, block.splitlines()[:-1])
        if line and ":" not in line
    ] or [""]
    if len(checksum) != 5 or not checksum.startswith("="):
        return None
    try:
        return crc24(base64.b64decode("".join(body[1:]))).to_bytes(
            3
        ) == base64.b64decode(checksum[1:])
    except ValueError:
        return False


def crc24(data: bytes) -> int:
    """Compute the OpenPGP CRC-24 checksum of ``data``."""
    crc = _CRC24_START
    for byte in data:
        crc ^= byte << 16
        for _ in range(8):
            crc = crc << 1 ^ _CRC24_POLYNOMIAL * (crc >> 23)
    return crc


def _number(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** i
        for i, digit in enumerate(reversed(digits))
    )
