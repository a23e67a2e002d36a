-- Status on 2019-12-21 without the no-dates step, with a months-based age band, starts since 2012.
SELECT nid, accessfilepath, hdd, sex, age_band, art_start, status, outcome FROM {{_aging_20191221}}
