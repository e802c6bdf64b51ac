"""Contract feed jobs: flattening nested histories, auditing missing histories and resolving player identities."""
