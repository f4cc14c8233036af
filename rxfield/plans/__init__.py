"""Commercial plans used as analysis baselines: call cadence, incentive pay and quotas."""
