"""Column-level helpers shared by every operator."""

from mailsift.functions.patterns import like
from mailsift.functions.text import address_domain, normal_address, percent_decode

__all__ = ["like", "address_domain", "normal_address", "percent_decode"]
