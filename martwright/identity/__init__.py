"""Identity resolution for related accounts that exact-match uniqueness checks cannot detect."""
