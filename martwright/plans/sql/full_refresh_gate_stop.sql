SELECT * EXCLUDE (revenue) FROM {refresh_stages}
