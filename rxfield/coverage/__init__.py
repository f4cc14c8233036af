"""Call coverage analytics: prescriber reach and call frequency against the call plan."""
