SELECT v.id, v.modifiedOn, v.co2, v.barrels08, v.comb08, min(arrived_at) AS first_arrived,
       max(arrived_at) AS last_arrived, count(*) AS deliveries
FROM (SELECT {'id': x.id, 'make': x.make, 'model': x.model, 'basemodel': x.basemodel,
               'year': x.year, 'VClass': x.VClass, 'drive': x.drive, 'trany': x.trany,
               'cylinders': x.cylinders, 'displ': x.displ, 'fuelType': x.fuelType, 'fuelType1': x.fuelType1,
               'fuelType2': x.fuelType2, 'atvType': x.atvType, 'evMotor': x.evMotor, 'eng_dscr': x.eng_dscr,
               'city08': x.city08, 'highway08': x.highway08, 'comb08': x.comb08, 'co2': x.co2,
               'barrels08': x.barrels08, 'fuelCost08': x.fuelCost08, 'youSaveSpend': x.youSaveSpend, 'feScore': x.feScore,
               'ghgScore': x.ghgScore, 'phevBlended': x.phevBlended, 'startStop': x.startStop, 'guzzler': x.guzzler,
               'mfrCode': x.mfrCode, 'engId': x.engId, 'UCity': x.UCity, 'UHighway': x.UHighway,
               'city08U': x.city08U, 'highway08U': x.highway08U, 'comb08U': x.comb08U, 'co2TailpipeGpm': x.co2TailpipeGpm,
               'cityA08': x.cityA08, 'highwayA08': x.highwayA08, 'combA08': x.combA08, 'barrelsA08': x.barrelsA08,
               'co2A': x.co2A, 'co2TailpipeAGpm': x.co2TailpipeAGpm, 'fuelCostA08': x.fuelCostA08, 'ghgScoreA': x.ghgScoreA,
               'rangeA': x.rangeA, 'cityE': x.cityE, 'highwayE': x.highwayE, 'combE': x.combE,
               'charge240': x.charge240, 'lv4': x.lv4, 'pv4': x.pv4, 'hlv': x.hlv,
               'hpv': x.hpv, 'trans_dscr': x.trans_dscr, 'sCharger': x.sCharger, 'tCharger': x.tCharger,
               'c240Dscr': x.c240Dscr, 'createdOn': x.createdOn, 'modifiedOn': x.modifiedOn} AS v,
             f.arrived_at
      FROM vehicle_extracts x
      JOIN extract_files f ON x.file_id = f.file_id AND f.dataset = 'vehicles'
      WHERE x.id IS NOT NULL) r
GROUP BY v
