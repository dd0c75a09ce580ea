-- SDRs by bookings.
-- uses: team_standings
SELECT tenant, name, position, position <= 3 AS podium, leads, booked, attended, converted,
    if(booked = 0, 0, 100 * attended / booked) AS attendance_pct,
    if(attended = 0, 0, 100 * converted / attended) AS conversion_pct,
    if(attendance_pct <= 25, 'low', if(attendance_pct >= 50, 'high', 'middle')) AS attendance_band,
    if(conversion_pct <= 30, 'low', if(conversion_pct >= 50, 'high', 'middle')) AS conversion_band,
    share_of_leader
FROM team_standings
WHERE role = 'sdr'
