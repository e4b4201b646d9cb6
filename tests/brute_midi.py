"""Straightforward per-clip Python versions of the MIDI frame jobs, used as
the reference in tests."""

from __future__ import annotations

import pandas as pd


def note_events(msgs: pd.DataFrame) -> pd.DataFrame:
    out = []
    for clip, m in msgs.groupby("clip_id"):
        m = m.sort_values(["track", "msg_no"]).copy()
        m["tick"] = m.groupby("track")["delta_ticks"].cumsum()
        tpb = int(m["ticks_per_beat"].iloc[0])
        changes = m[m["type"] == "set_tempo"].sort_values(["tick", "track", "msg_no"])
        segs = [(0, 500000, 0.0)]
        for t, tempo in zip(changes["tick"], changes["tempo"]):
            t0, tp0, s0 = segs[-1]
            segs.append((int(t), int(tempo), s0 + (int(t) - t0) * tp0 / (tpb * 1e6)))

        def secs(x):
            cur = segs[0]
            for s in segs:
                if s[0] <= x:
                    cur = s
            return cur[2] + (x - cur[0]) * cur[1] / (tpb * 1e6)

        m["time"] = [secs(int(x)) for x in m["tick"]]
        length = m["time"].max()
        notes = m[m["type"].isin(["note_on", "note_off"])].copy()
        off = (notes["type"] == "note_off") | (notes["velocity"].fillna(0) == 0)
        notes["type"] = ["note_off" if o else "note_on" for o in off]
        notes["velocity"] = [None if o else int(v) for o, v in zip(off, notes["velocity"])]
        notes = notes.sort_values(["time", "track", "msg_no"])
        notes["event_no"] = range(1, len(notes) + 1)
        for r in notes.itertuples():
            pitch = None if pd.isna(r.note) else int(r.note)
            out.append((clip, r.event_no, r.type, pitch, r.velocity, r.time, length))
    return pd.DataFrame(out, columns=["clip_id", "event_no", "type", "pitch", "velocity", "time", "length"])


def frame_features(events: pd.DataFrame, n_frames: int = 450, window: float = 0.03):
    matches, energy = [], []
    for clip, ev in events.groupby("clip_id"):
        length = ev["length"].iloc[0]
        on = ev[(ev["type"] == "note_on") & (ev["velocity"].fillna(0) > 0)]
        e, level = 0.0, 0.0
        for k in range(n_frames):
            ft = k / n_frames * length
            hit = on[(on["time"] - ft).abs() <= window]
            for r in hit.itertuples():
                matches.append((clip, k, r.event_no, r.pitch, int(r.velocity)))
            n = len(hit)
            v = hit["velocity"].astype(float) / 127.0
            low = min(v[hit["pitch"] < 50].sum(), 1.0)
            mid = min(v[(hit["pitch"] >= 50) & (hit["pitch"] < 70)].sum(), 1.0)
            high = min(v[hit["pitch"] >= 70].sum(), 1.0)
            mv = hit["velocity"].astype(float).mean() if n else None
            mp = hit["pitch"].astype(float).mean() if n else None
            e = 0.6 * e + 0.4 * mv / 127.0 if n else 0.9 * e
            if n and mp is not None and not pd.isna(mp):
                level = min(max((mp - 30.0) / 50.0, 0.0), 1.0)
            energy.append((clip, k, float(low), float(mid), float(high), n, mv, mp, e, level))
    cols = ["clip_id", "frame", "low", "mid", "high", "n_notes", "mean_velocity", "mean_pitch", "energy", "pitch_level"]
    return (pd.DataFrame(matches, columns=["clip_id", "frame", "event_no", "pitch", "velocity"]),
            pd.DataFrame(energy, columns=cols))
