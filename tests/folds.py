"""A plain Python fold of the per-run Live and Lost rules, used as the expected result."""


def fold_python(live0, lost0, runs):
    """Plain Python fold of the per-run rules, applied one run at a time. runs: [(run_id, run_ts, snapshot set, extracted set)]."""
    live = {}
    for u, fs in live0:
        if u is not None and (u not in live or fs > live[u]):
            live[u] = fs
    lost = {}
    for u, fs, ld in lost0:
        if u not in lost or (ld, fs) > lost[u]:
            lost[u] = (ld, fs)
    history = []
    for run_id, run_ts, snap, got in runs:
        new_live = {u: fs for u, fs in live.items() if u in snap}
        for u in snap:
            if u not in live and u in got:
                new_live[u] = run_ts
        new_lost = {u: v for u, v in lost.items() if u not in snap}
        for u, fs in live.items():
            if u not in snap:
                cand = (run_ts, fs)
                if u not in new_lost or cand > new_lost[u]:
                    new_lost[u] = cand
        live, lost = new_live, new_lost
        rows = {(run_id, u, "live", fs, None) for u, fs in live.items()}
        rows |= {(run_id, u, "lost", fs, ld) for u, (ld, fs) in lost.items()}
        history.append(rows)
    return history
